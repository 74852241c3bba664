"""Sufficient statistics for correlation and regression: counts, means and centred sums per column pair.

Aggregating thousands of column pairs one expression at a time is slow, so each task pre-aggregates its
rows into partial sums with a few matrix products. Only the partial sums are shuffled and merged, and
their size depends on the column count rather than the row count.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators import batches
from tidemark.operators.cleaning import VALUES_COL

PAIR_SUMS_DDL = "n double, mean_a double, mean_b double, squares_a double, squares_b double, products double"

# A centred sum of squares below this fraction of the raw sum indicates catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-4


class PairSums(NamedTuple):
    """Sums over pairwise-complete observations, with one array element per column pair. Empty by default."""

    n: np.ndarray | float = 0.0
    mean_a: np.ndarray | float = 0.0
    mean_b: np.ndarray | float = 0.0
    squares_a: np.ndarray | float = 0.0
    squares_b: np.ndarray | float = 0.0
    products: np.ndarray | float = 0.0

    @classmethod
    def against(cls, columns: np.ndarray, target: np.ndarray) -> "PairSums":
        """Compute the sums for each column paired with ``target``.

        Inputs must have no missing values. A constant column has a centred sum of squares of exactly 0.
        """
        (mean_a, a), (mean_b, b) = _centre_values(
            columns.astype(np.float64, copy=False)
        ), _centre_values(target)
        return cls(
            *np.broadcast_arrays(
                float(len(b)),
                mean_a,
                mean_b,
                np.einsum("i...,i...", a, a),
                b @ b,
                b @ a,
            )
        )

    @classmethod
    def of_all_pairs(cls, values: np.ndarray) -> "PairSums":
        """Compute the sums for all column pairs a <= b, in ``triu_indices`` order. NaN marks a missing value."""
        is_present = ~np.isnan(values)
        weights = is_present.astype(np.float64)
        column_min = np.nan_to_num(np.fmin.reduce(values, axis=0))
        column_mean = column_min + np.nansum(values - column_min, axis=0) / np.maximum(
            weights.sum(axis=0), 1
        )
        shifted = np.where(is_present, values - column_mean, 0.0)
        a, b = np.triu_indices(values.shape[1])
        n = weights.T @ weights
        sums = shifted.T @ weights
        raw_squares = (shifted**2).T @ weights
        offsets = sums / np.maximum(n, 1)
        means = column_mean[:, None] + offsets
        squares = raw_squares - sums * offsets
        products = shifted.T @ shifted - sums * offsets.T
        result = np.array(
            [
                n[a, b],
                means[a, b],
                means[b, a],
                squares[a, b],
                squares[b, a],
                products[a, b],
            ]
        )
        has_cancellation = squares < _CANCELLATION_THRESHOLD * raw_squares
        for pair in np.flatnonzero(has_cancellation[a, b] | has_cancellation[b, a]):
            both_present = is_present[:, a[pair]] & is_present[:, b[pair]]
            result[:, pair] = cls.against(
                values[both_present, a[pair]], values[both_present, b[pair]]
            )
        return cls(*result)

    def merge(self, other: "PairSums") -> "PairSums":
        """Merge two partial results into the sums over their combined rows."""
        n = self.n + other.n
        other_fraction = other.n / np.maximum(n, 1)
        delta_a = other.mean_a - self.mean_a
        delta_b = other.mean_b - self.mean_b
        weight = self.n * other_fraction
        return PairSums(
            n,
            self.mean_a + delta_a * other_fraction,
            self.mean_b + delta_b * other_fraction,
            self.squares_a + other.squares_a + weight * delta_a * delta_a,
            self.squares_b + other.squares_b + weight * delta_b * delta_b,
            self.products + other.products + weight * delta_a * delta_b,
        )


def compute_pair_sums(
    df: DataFrame, keys: Sequence[str], num_columns: int
) -> DataFrame:
    """Compute sums per key and index pair ``a`` <= ``b`` in ``VALUES_COL``, over rows where both values are present."""
    keys = list(keys)

    def compute_partial_sums(
        input_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        a, b = np.int32(np.triu_indices(num_columns))
        for group in batches.groups(input_batches, keys):
            first_batch = next(group)
            sums = reduce(
                PairSums.merge,
                map(_compute_batch_pair_sums, group),
                _compute_batch_pair_sums(first_batch),
            )
            yield from batches.prepend_group_keys(
                first_batch, keys, {"a": a, "b": b} | sums._asdict()
            ).to_batches()

    values = df.select(*keys, VALUES_COL)
    ordered = values.sortWithinPartitions(*keys) if keys else values
    schema = batches.build_output_schema(df, keys, f"a int, b int, {PAIR_SUMS_DDL}")
    return merge_partial_sums(
        ordered.mapInArrow(compute_partial_sums, schema), [*keys, "a", "b"]
    )


def merge_partial_sums(
    partial_sums: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Merge partial sums by key. Each key has roughly one row per task or block.

    Means are shifted by the mean of the largest partial, so equal means contribute exactly zero variance.
    """
    key_window = Window.partitionBy(*keys)
    reference_means = {
        f"_origin_{side}": F.max_by(f"mean_{side}", "n").over(key_window)
        for side in "ab"
    }
    n = F.col("n")
    delta = {side: F.col(f"mean_{side}") - F.col(f"_origin_{side}") for side in "ab"}
    mean_delta = {
        side: F.sum(n * delta[side]) / F.greatest(F.sum(n), F.lit(1.0)) for side in "ab"
    }

    def merge_centred_sum(name: str, left: str, right: str) -> Column:
        between_groups = (
            F.sum(n * delta[left] * delta[right])
            - F.sum(n) * mean_delta[left] * mean_delta[right]
        )
        return (F.sum(name) + between_groups).alias(name)

    return (
        partial_sums.withColumns(reference_means)
        .groupBy(*keys)
        .agg(
            F.sum(n).cast("bigint").alias("n"),
            *[
                (F.max(f"_origin_{side}") + mean_delta[side]).alias(f"mean_{side}")
                for side in "ab"
            ],
            merge_centred_sum("squares_a", "a", "a"),
            merge_centred_sum("squares_b", "b", "b"),
            merge_centred_sum("products", "a", "b"),
            *aggregates,
        )
    )


def _compute_batch_pair_sums(batch: pa.RecordBatch) -> PairSums:
    return PairSums.of_all_pairs(batches.to_matrix(batch[VALUES_COL]))


def _centre_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    shifted = values - values[0]
    offset = shifted.mean(axis=0)
    return values[0] + offset, shifted - offset
