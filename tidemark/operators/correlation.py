"""Pairwise column correlations and pruning of nearly collinear columns. Non-finite values are ignored."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.numeric import round_to_decimals
from tidemark.functions.statistics import correlation_from_sums
from tidemark.operators import batches
from tidemark.operators.cleaning import VALUES_COL, pack_finite_values
from tidemark.operators.pair_sums import PAIR_SUMS_DDL, PairSums, compute_pair_sums
from tidemark.operators.reshaping import (
    POSITION_COL,
    name_at,
    names_to_array,
    build_name_table,
)
from tidemark.operators.series import SeriesFrame

HIGH_CORRELATION_THRESHOLD = 0.9


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n`` and ``r`` for every ordered pair ``col_a``, ``col_b``, using pairwise-complete rows."""
    # An all-NaN row contributes to no pair, but ensures that empty input still produces a full matrix.
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        F.array_repeat(F.lit(np.nan), len(columns))
    )
    sums_df = compute_pair_sums(
        df.select(pack_finite_values(columns)).union(placeholder_df), [], len(columns)
    )
    return _build_named_correlations(sums_df, [], columns)


def find_high_correlations(
    corr_df: DataFrame, threshold: float = HIGH_CORRELATION_THRESHOLD
) -> DataFrame:
    """Return the pairs whose absolute ``r``, rounded to nine decimals, is above the threshold and below 1."""
    abs_corr = round_to_decimals(F.abs("r"), 9)
    return corr_df.where((abs_corr > threshold) & (abs_corr < 1))


def find_high_correlations_by_series(
    series: SeriesFrame,
    columns: Sequence[str],
    threshold: float = HIGH_CORRELATION_THRESHOLD,
) -> DataFrame:
    """Find high correlations within each series' ``VALUES_COL``. Unsplit series are prefiltered in their task."""
    keys, width = series.keys, len(columns)

    def find_correlated_pairs(series_tables: Iterator[pa.Table]) -> Iterator[pa.Table]:
        a, b = np.int32(np.triu_indices(width, 0))
        for table in series_tables:
            sums = PairSums.of_all_pairs(batches.to_matrix(table[VALUES_COL]))
            is_correlated = (a < b) & (
                np.abs(sums.products)
                > threshold * np.sqrt(sums.squares_a) * np.sqrt(sums.squares_b)
            )
            correlated_pairs = {
                name: values[is_correlated]
                for name, values in ({"a": a, "b": b} | sums._asdict()).items()
            }
            yield batches.prepend_group_keys(table, keys, correlated_pairs)

    schema = series.key_schema(f"a int, b int, {PAIR_SUMS_DDL}")
    sums_df = series.select(VALUES_COL).map_whole(find_correlated_pairs, schema)
    if series.blocks is not None:
        sums_df = sums_df.unionByName(compute_pair_sums(series.split, keys, width))
    return find_high_correlations(
        _build_named_correlations(sums_df, keys, columns), threshold
    )


def collinear_inputs(
    corr_df: DataFrame,
    columns: Sequence[str],
    input_cols: Sequence[str],
    threshold: float = HIGH_CORRELATION_THRESHOLD,
) -> DataFrame:
    """Count each input's highly correlated ``partners`` among ``columns``, which must start with ``input_cols``.

    ``dropped`` flags both columns of every pair; ``dropped_keep_first`` flags only the later one.
    """
    min_partner_position = F.min(
        F.array_position(names_to_array(columns), F.col("col_b")) - 1
    )
    pairs_by_feature = find_high_correlations(corr_df, threshold).groupBy(
        F.col("col_a").alias("feature")
    )
    partners_df = pairs_by_feature.agg(
        F.count("*").alias("_partners"), min_partner_position.alias("_earliest")
    )
    return (
        build_name_table(corr_df.sparkSession, input_cols)
        .join(partners_df, "feature", "left")
        .select(
            "feature",
            F.coalesce("_partners", F.lit(0)).cast("int").alias("partners"),
            F.col("_partners").isNotNull().alias("dropped"),
            F.coalesce(F.col("_earliest") < F.col(POSITION_COL), F.lit(False)).alias(
                "dropped_keep_first"
            ),
        )
    )


def _build_named_correlations(
    sums_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    symmetric_df = sums_df.withColumn(
        "_first", F.explode(F.array_distinct(F.array("a", "b")))
    )
    return symmetric_df.select(
        *keys,
        name_at(columns, "_first").alias("col_a"),
        name_at(columns, F.expr("a + b - _first")).alias("col_b"),
        F.col("n").cast("bigint"),
        correlation_from_sums(
            F.col("products"), F.col("squares_a"), F.col("squares_b")
        ).alias("r"),
    )
