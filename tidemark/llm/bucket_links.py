"""Link all near-duplicates that share an LSH bucket of any size, without enumerating the bucket's pairs.

1. A bucket's leader is its smallest node. Buckets with the same leader are merged into one candidate group, so each
   text is shuffled once per leader instead of once per bucket.
2. Each group is compared in blocks of bounded size, and each task returns a spanning forest. The leader and a few
   sampled probe nodes are replicated to every block. This resolves small groups, and large groups whose nodes all
   connect to the leader.
3. The remaining large groups are caused by a passage shared by many texts. Shingles that occur in the leader or in
   two probes are treated as common and sorted last. By the prefix filtering principle, near-duplicates share a shingle
   in their prefixes under that order, so rare prefix shingles define new, small buckets, for which steps 1 and 2 are
   repeated.
4. Any links still missing depend only on common shingles. Each has an endpoint in the core: the texts made up almost
   entirely of common shingles. Only block pairs that can contain such a link and are not yet connected are compared.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import counts_to_offsets, concat_ranges, to_list_array
from tidemark.llm.joins import lookup_join
from tidemark.llm.shingle_sets import ShingleSets, min_connected_ids
from tidemark.session import materialize

_FINDINGS = "leader long, node long, root long, load double, is_open boolean, rare long, spare long, prefix array<long>"
# Approximate ratio of a block's capacity to the space taken up by probe nodes.
_BLOCK_PER_PROBES = 16
_SIDES = "is_core", "root != leader"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    With 32 bands of 5 rows, LSH misses 1 in 330,000 pairs exactly at the threshold, and 1 in 140 million at a
    similarity of 0.85. A block holds about ``block_nodes`` texts or ``block_shingles`` shingles, whichever is less.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    block_nodes: int = 256
    block_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        sizes = (
            self.shingle_words,
            self.bands,
            self.band_rows,
            self.block_nodes,
            self.block_shingles,
        )
        if min(sizes) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Sizes must be at least 1, and the threshold must be above 0 and at most 1."
            )

    def load(self, shingle_count: Column) -> Column:
        """Return the fraction of a block's capacity that a text uses."""
        return F.least(
            F.greatest(
                shingle_count / self.block_shingles, F.lit(1 / self.block_nodes)
            ),
            F.lit(1.0),
        )


def find_verified_links(
    bucketed_nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (``node``, ``root``) links with the same connectivity as the near-duplicate pairs in each candidate group.

    ``bucketed_nodes`` has the columns ``bucket``, ``node`` and the node's ``load``; ``texts`` has ``node`` and ``text``.
    """
    groups = _build_candidate_groups(bucketed_nodes)
    texts = materialize(
        lookup_join(
            texts, materialize(groups.select("node").distinct()), "node", "semi"
        ).distinct()
    )
    links, unresolved = _compare_blocks(groups, texts, similarity)
    if unresolved is None:
        return links
    prefixes = unresolved.groupBy("node").agg(
        F.collect_set("prefix").alias("prefixes"), F.max("load").alias("load")
    )
    rebucketed = prefixes.selectExpr(
        "explode(array_distinct(flatten(prefixes))) AS bucket", "node", "load"
    )
    prefix_links, prefix_unresolved = _compare_blocks(
        _build_candidate_groups(rebucketed), texts, similarity
    )
    remaining = unresolved.where("spare >= fewest_rare").withColumn(
        "is_core", F.expr("spare >= rare")
    )
    if prefix_unresolved is not None:
        remaining = remaining.union(
            prefix_unresolved.withColumn("is_core", F.lit(True))
        )
    return links.union(prefix_links).union(
        _compare(_build_block_pairs(remaining), texts, similarity).select(
            "node", "root"
        )
    )


def _build_candidate_groups(bucketed_nodes: DataFrame) -> DataFrame:
    """Pair each ``leader`` with every ``node`` in the buckets it leads."""
    bucket_bounds = bucketed_nodes.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.max("node").alias("last")
    )
    leaders = materialize(bucket_bounds.where("leader < last").drop("last"))
    return materialize(
        lookup_join(bucketed_nodes, leaders, "bucket")
        .groupBy("leader", "node")
        .agg(F.max("load").alias("load"))
    )


def _compare_blocks(
    groups: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame | None]:
    """Return the links found within blocks and the open nodes of unresolved groups, or None if all are resolved."""
    large_groups = materialize(
        groups.groupBy("leader")
        .agg(_blocks("true").alias("blocks"))
        .where("blocks > 1")
    )
    assignments = (
        lookup_join(groups, large_groups, "leader", "left")
        .fillna({"blocks": 1})
        .withColumn(
            "draw", F.pmod(F.xxhash64("node"), F.col("blocks") * _BLOCK_PER_PROBES)
        )
        .withColumn("is_open", F.expr("blocks > 1 AND node != leader AND draw > 0"))
        .withColumn(
            "tiles",
            F.expr("if(is_open, array(draw % blocks), sequence(0, blocks - 1))"),
        )
    )
    results = _compare(assignments, texts, similarity)
    links = results.select("node", "root")
    open_nodes = results.where("is_open")
    if open_nodes.where("root != leader").isEmpty():
        return links, None
    group_stats = open_nodes.groupBy("leader").agg(
        F.min("rare").alias("fewest_rare"), F.max("root").alias("last_root")
    )
    return links, lookup_join(
        open_nodes, materialize(group_stats.where("last_root != leader")), "leader"
    )


def _build_block_pairs(members: DataFrame) -> DataFrame:
    """Hash-partition groups into new blocks, query blocks first, and pair each query block with every later block.

    Any missing link has an endpoint in the core and an endpoint not connected to the leader. The smaller of these two
    node sets is used as the query side, flagged by ``seeks``.
    """
    candidate_plans = [
        F.struct(
            _blocks(side).alias("seeking"),
            _blocks(f"NOT ({side})").alias("waiting"),
            F.lit(side_idx).alias("side"),
        )
        for side_idx, side in enumerate(_SIDES)
    ]
    plans = (
        members.groupBy("leader")
        .agg(F.least(*candidate_plans).alias("plan"))
        .select("leader", "plan.*")
        .where("seeking > 0")
    )
    block_expr = "if(seeks, pmod(xxhash64(node), seeking), seeking + pmod(xxhash64(node), waiting))"
    paired_blocks_expr = "sequence(0, if(seeks, seeking + waiting, seeking) - 1)"
    tiles_expr = f"transform({paired_blocks_expr}, other -> least(block, other) * (seeking + waiting) + greatest(block, other))"
    return (
        lookup_join(members, materialize(plans), "leader")
        .withColumn("seeks", F.expr(f"array({', '.join(_SIDES)})[side]"))
        .withColumn("block", F.expr(block_expr))
        .withColumns({"tiles": F.expr(tiles_expr), "is_open": F.lit(False)})
    )


def _blocks(condition: str) -> Column:
    """Return the number of blocks needed for the nodes matching a SQL condition."""
    return F.expr(f"ceil(sum(if({condition}, load, 0)))")


def _compare(
    placed: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    with_text = placed.select("leader", "node", "load", "is_open", "tiles").join(
        texts, "node"
    )
    tiles = (
        with_text.withColumn("tile", F.explode("tiles"))
        .drop("tiles")
        .groupBy("leader", "tile")
    )
    return materialize(
        tiles.applyInArrow(lambda tile: _compare_tile(tile, similarity), _FINDINGS)
    )


def _compare_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return the nodes linked to a smaller ``root`` in the tile, plus open nodes (not yet compared with their whole group).

    For an open node, ``rare`` is its number of rare shingles and ``prefix`` lists those in its prefix. Common shingles
    alone can link it only to a text with at most ``spare`` rare shingles.
    """
    nodes = tile["node"].to_numpy()
    is_open = tile["is_open"].to_numpy()
    shingle_sets = ShingleSets(tile["text"].combine_chunks(), similarity.shingle_words)
    roots = min_connected_ids(
        nodes, shingle_sets.similarities() >= similarity.threshold
    )
    rare_shingles = np.zeros(0, np.uint64)
    rare_counts = np.zeros(len(nodes), np.int64)
    if is_open.any():
        rare_shingles, rare_counts = shingle_sets.rare_shingles(
            np.where(nodes == tile["leader"].to_numpy(), 1, ~is_open / 2)
        )
    prefix_lengths = np.minimum(
        rare_counts,
        shingle_sets.sizes - np.int64(similarity.threshold * shingle_sets.sizes) + 1,
    )
    columns = {
        **{name: tile[name] for name in ("leader", "node", "load", "is_open")},
        "root": roots,
        "rare": rare_counts,
        "spare": np.int64(
            np.ceil((shingle_sets.sizes - rare_counts) / similarity.threshold)
        )
        - shingle_sets.sizes,
        "prefix": to_list_array(
            rare_shingles[
                concat_ranges(counts_to_offsets(rare_counts)[:-1], prefix_lengths)
            ].view(np.int64),
            counts_to_offsets(prefix_lengths),
        ),
    }
    return pa.table(columns).filter(is_open | (roots < nodes))
