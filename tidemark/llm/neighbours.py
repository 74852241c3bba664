"""Approximate maximum inner product search using Gaussian random projections (SRS; Sun et al., VLDB 2014).

Gaussian projections are 2-stable: a pair's projected squared distance is its true squared distance times a chi-square
variable. Candidates are retrieved from a kd-tree at increasing projected distance and scored on the original vectors.
A query terminates once any point closer than its k-th best would, with the given confidence, already have been visited.

The corpus is hash-partitioned into cells and the queries into blocks, both of bounded size. Each task indexes one cell
and searches it for one block of queries, so every row is indexed and nothing is broadcast.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.arrays import concat_ranges
from tidemark.llm.kd_tree import KdTree

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_QUERIES_PER_BATCH = 512
_PAIRS_PER_BATCH = 512
_MAX_PENDING_PAIRS = 1 << 14
# On the unit sphere, squared distances below this value are rounding error.
_MIN_RADIUS = 1e-9


@dataclass(frozen=True)
class SearchConfig:
    """Search parameters. Each true neighbour is found with probability >= ``confidence``, a lower bound on mean recall."""

    k: int = 20
    projections: int = 12
    confidence: float = 0.97
    cell_rows: int = 1 << 14
    block_rows: int = 1 << 14
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.k, self.projections, self.cell_rows, self.block_rows) < 1
            or not 0 < self.confidence < 1
        ):
            raise ValueError(
                "Counts must be at least 1, and the confidence must lie between 0 and 1."
            )


def find_nearest_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    config: SearchConfig = SearchConfig(),
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top ``k`` by inner product: ``query_id``, 1-based ``rank``, ``vec_id``, exact ``score``.

    Self-matches are excluded, and ties are broken by the smaller id. Rows are dropped if their id is null, or their
    vector is null, empty, all zeros or contains a null or non-finite component. Only vectors of the same dimension are
    compared. Duplicate ids are deduplicated by keeping the greatest vector. The result is empty if either input is
    empty. Other columns are ignored.
    """
    corpus_df, query_df = (
        _filter_valid_vectors(df, key, vector) for df in (corpus, queries)
    )
    num_cells = max(1, math.ceil(corpus.count() / config.cell_rows))
    num_blocks = max(1, math.ceil(queries.count() / config.block_rows))
    corpus_df = corpus_df.withColumn("cell", _hash_bucket(num_cells)).withColumn(
        "block", _explode_buckets(num_blocks)
    )
    query_df = query_df.withColumn("cell", _explode_buckets(num_cells)).withColumn(
        "block", _hash_bucket(num_blocks)
    )

    def search_cell(cell: pa.Table, block: pa.Table) -> pa.Table:
        if not cell.num_rows or not block.num_rows:
            return _RESULT_SCHEMA.empty_table()
        index = ProjectedIndex(*_to_ids_and_matrix(cell), config)
        ids, vectors = _to_ids_and_matrix(block)
        batches = (
            slice(start, start + _QUERIES_PER_BATCH)
            for start in range(0, len(ids), _QUERIES_PER_BATCH)
        )
        return pa.concat_tables(
            index.nearest(ids[batch], vectors[batch]) for batch in batches
        )

    group_keys = ["length", "cell", "block"]
    cogrouped = corpus_df.groupBy(group_keys).cogroup(query_df.groupBy(group_keys))
    candidates_df = cogrouped.applyInArrow(
        search_cell, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(F.col("rank") <= config.k)


class ProjectedIndex:
    """One cell's vectors, sorted by id, and a kd-tree of their projections. ``verified`` counts exact inner products."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, config: SearchConfig
    ) -> None:
        self.ids = ids
        self.vectors = vectors
        self.k = config.k
        self.verified = 0
        self.stopping_ratio = chi_square_quantile(config.confidence, config.projections)
        self.directions = np.random.default_rng(config.seed).normal(
            size=(vectors.shape[1] + 1, config.projections)
        )
        # Add a coordinate to map all vectors onto the unit sphere, where a larger inner product means a smaller distance.
        norms = _norms(vectors)
        self.longest = norms.max()
        augmented = np.column_stack(
            [vectors / self.longest, np.sqrt(1 - (norms / self.longest) ** 2)]
        )
        self.tree = KdTree(augmented @ self.directions)

    def nearest(self, ids: np.ndarray, vectors: np.ndarray) -> pa.Table:
        """Find each query's top k, expanding its radius until the chi-square test passes or the cell is exhausted."""
        norms = _norms(vectors)
        projected = (vectors / norms[:, None]) @ self.directions[:-1]
        top_k = _TopK(len(ids), self.k)
        num_visited = np.zeros(len(ids), np.int64)
        inner = np.full(len(ids), -np.inf)
        outer = np.maximum(self.tree.local_scale(projected), 0) + _MIN_RADIUS
        active = np.arange(len(ids))
        while len(active):
            for query_idx, point_idx in self.tree.shell(
                projected, active, inner, outer
            ):
                num_visited += np.bincount(query_idx, minlength=len(ids))
                not_self = self.ids[point_idx] != ids[query_idx]
                query_idx = query_idx[not_self]
                point_idx = point_idx[not_self]
                top_k.offer(
                    query_idx, point_idx, self._products(vectors, query_idx, point_idx)
                )
            top_k.settle()
            stop_threshold = self.stopping_ratio * (
                2 - 2 * top_k.scores[:, -1] / norms / self.longest
            )
            active = active[
                (outer[active] < stop_threshold[active])
                & (num_visited[active] < len(self.ids))
            ]
            inner = outer
            outer = np.minimum(2 * outer, stop_threshold)
        query_idx, rank = np.nonzero(top_k.points >= 0)
        return pa.table(
            [
                ids[query_idx],
                self.ids[top_k.points[query_idx, rank]],
                top_k.scores[query_idx, rank],
            ],
            schema=_RESULT_SCHEMA,
        )

    def _products(
        self, vectors: np.ndarray, query_idx: np.ndarray, point_idx: np.ndarray
    ) -> np.ndarray:
        self.verified += len(query_idx)
        scores = np.empty(len(query_idx))
        for start in range(0, len(query_idx), _PAIRS_PER_BATCH):
            batch = slice(start, start + _PAIRS_PER_BATCH)
            np.einsum(
                "ij,ij->i",
                vectors.take(query_idx[batch], 0),
                self.vectors.take(point_idx[batch], 0),
                out=scores[batch],
            )
        return scores


class _TopK:
    """The running top-k points for each query, by descending score. Empty slots have point index -1."""

    def __init__(self, num_queries: int, k: int) -> None:
        self.scores = np.full((num_queries, k), -np.inf)
        self.points = np.full((num_queries, k), -1)
        self.pending: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.pending_pairs = 0

    def offer(
        self, query_idx: np.ndarray, point_idx: np.ndarray, scores: np.ndarray
    ) -> None:
        candidates = np.flatnonzero(scores >= self.scores[query_idx, -1])
        self.pending.append(
            (query_idx[candidates], point_idx[candidates], scores[candidates])
        )
        self.pending_pairs += len(candidates)
        if self.pending_pairs > _MAX_PENDING_PAIRS:
            self.settle()

    def settle(self) -> None:
        num_queries, k = self.scores.shape
        current = (
            np.repeat(np.arange(num_queries), k),
            self.points.ravel(),
            self.scores.ravel(),
        )
        query_idx, point_idx, scores = map(
            np.concatenate, zip(current, *self.pending, strict=True)
        )
        order = np.lexsort((point_idx, -scores, query_idx))
        top_idx = order[
            concat_ranges(
                np.searchsorted(query_idx[order], np.arange(num_queries)),
                np.full(num_queries, k),
            )
        ].reshape(num_queries, k)
        self.points, self.scores, self.pending, self.pending_pairs = (
            point_idx[top_idx],
            scores[top_idx],
            [],
            0,
        )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the inverse CDF of the chi-square distribution with ``dof`` degrees of freedom, by bisection."""

    def cdf(value: float) -> float:
        orders = dof / 2 + np.arange(int(value) + 100)
        return sum(
            math.exp(order * math.log(value / 2) - value / 2 - math.lgamma(order + 1))
            for order in orders
        )

    low, high = 0.0, 4.0 * dof + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def _filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    vectors_df = df.select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    valid_df = vectors_df.where(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda component: component != 0)
    )
    return (
        valid_df.groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("length", F.size("vector"))
    )


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(num_buckets)).cast("int")


def _explode_buckets(num_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    sorted_table = table.sort_by("id")
    components = sorted_table["vector"].combine_chunks().flatten().to_numpy()
    return sorted_table["id"].to_numpy(), components.astype(np.float64).reshape(
        table.num_rows, -1
    )


def _norms(vectors: np.ndarray) -> np.ndarray:
    """Compute the L2 norms of non-zero vectors, scaling first so that squaring does not overflow or underflow."""
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)
