"""Table-level profiling of numeric columns. Every requested column gets an output row, even for an empty table."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import finite_or_null
from tidemark.functions.statistics import scale_of, has_variation
from tidemark.operators.blocks import plan_partition_layout
from tidemark.operators.quantiles import (
    BRACKET_SKETCH_SIZE,
    QUARTILES,
    compute_bracketed_quartiles,
    describe_counts,
)
from tidemark.operators.reshaping import (
    POSITION_COL,
    melt,
    name_at,
    build_name_table,
    pack_columns,
    union_splits,
    union,
)
from tidemark.operators.series import SeriesSpec
from tidemark.session import materialize

# Sketch sizes. The standard error is about 0.0001 in normalised rank for quantiles (KLL) and 0.8% for counts (HLL).
QUANTILE_SKETCH_SIZE = 12_000
COUNT_SKETCH_BITS = 14

# Spark's whole-stage codegen handles up to 100 columns, and sketch aggregation falls back to sorting above 128 groups.
# Wider tables are processed in batches of disjoint columns, so each column is still scanned only once.
_COLUMNS_PER_BATCH = 96


def head(df: DataFrame, spec: SeriesSpec, n: int = 5) -> DataFrame:
    """Return the first ``n`` distinct rows of each series with their ``row_index``, filtering before the shuffle.

    Duplicates share a rank and would all pass the filter. Long series can contain any number of them,
    so those series are deduplicated first.
    """
    if long_series := plan_partition_layout(df, spec.keys).long:
        df = long_series.without(df).union(long_series.only(df).distinct())
    rank = F.dense_rank().over(Window.partitionBy(*spec.keys).orderBy(*spec.order))
    head_df = df.withColumn("_rank", rank).where(F.col("_rank") <= n).distinct()
    return head_df.withColumn("row_index", F.col("_rank") - 1).drop("_rank")


def tail(df: DataFrame, spec: SeriesSpec, n: int) -> DataFrame:
    """Return the last ``n`` rows of each series, filtering before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy(*spec.keys).orderBy(*map(F.desc, spec.order))
    )
    return df.withColumn("_rank", rank).where(F.col("_rank") <= n).drop("_rank")


def missing_cells(
    splits: dict[str, DataFrame], columns: dict[str, Sequence[str]]
) -> DataFrame:
    """Count missing (null or NaN) and infinite values per split and column, and report each split's shape."""
    x = F.col("x")
    conditions = {
        "n_missing": x.isNull() | F.isnan(x),
        "n_infinite": F.abs(x) == math.inf,
        "n_rows": F.lit(True),
    }
    aggregates = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    counts_df = union_splits(
        {
            name: _aggregate_per_column(df, columns[name], *aggregates)
            for name, df in splits.items()
        }
    )
    split_window = Window.partitionBy("split")
    return counts_df.fillna(0).select(
        "split",
        "feature",
        *conditions,
        F.count("*").over(split_window).cast("int").alias("n_columns"),
        F.sum("n_missing").over(split_window).alias("total_missing"),
    )


@dataclass(frozen=True)
class ValueCounts:
    """Frequency of each value ``x`` per split and column, excluding null and NaN."""

    splits: dict[str, DataFrame]
    columns: Sequence[str]
    counts: DataFrame

    @classmethod
    def of(cls, splits: dict[str, DataFrame], columns: Sequence[str]) -> "ValueCounts":
        values_df = _cells(splits, columns).where(
            F.col("x").isNotNull() & ~F.isnan("x")
        )
        return cls(
            splits, columns, values_df.groupBy("split", POSITION_COL, "x").count()
        )

    def materialized(self) -> "ValueCounts":
        """Return a copy with the counts materialized, since ``describe`` reads them several times."""
        return replace(self, counts=materialize(self.counts))

    def describe(self) -> DataFrame:
        """Compute exact count, mean, sample standard deviation, range and quartiles of each column's finite values."""
        summary_df = describe_counts(
            self.counts.where(finite_or_null("x").isNotNull()), [POSITION_COL, "split"]
        )
        stats_df = summary_df.withColumn(
            "split", name_at(list(self.splits), "split")
        ).drop("n_rows", "n_distinct")
        all_columns_df = union_splits(dict.fromkeys(self.splits, self._names))
        return (
            all_columns_df.join(stats_df, ["split", POSITION_COL], "left")
            .drop(POSITION_COL)
            .fillna({"n": 0})
        )

    def distinct(self) -> DataFrame:
        """Return each column's data type in the first split and its exact ``<split>_distinct`` counts."""
        first_df = next(iter(self.splits.values()))
        split = F.col("split")
        counts = [
            F.count_if(split == index).alias(f"{name}_distinct")
            for index, name in enumerate(self.splits)
        ]
        types = [first_df.schema[name].dataType.simpleString() for name in self.columns]
        types_df = self._names.withColumn("column_type", name_at(types))
        return (
            types_df.join(
                self.counts.groupBy(POSITION_COL).agg(*counts), POSITION_COL, "left"
            )
            .drop(POSITION_COL)
            .fillna(0)
        )

    @property
    def _names(self) -> DataFrame:
        return build_name_table(self.counts.sparkSession, self.columns)


def describe_columns(splits: dict[str, DataFrame], columns: Sequence[str]) -> DataFrame:
    """Compute the same statistics as ``ValueCounts.describe`` in two passes.

    Only sketches and values near the quartiles are shuffled.
    """
    x = F.col("x")
    is_finite = finite_or_null("x").isNotNull()
    group_keys = [POSITION_COL, "split"]
    aggregates = [
        F.count(x).alias("n"),
        F.when(has_variation(x), F.avg(x)).otherwise(F.min(x)).alias("mean"),
        F.when(has_variation(x), F.stddev_samp(x))
        .when(F.count(x) > 1, 0.0)
        .alias("std"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
        F.kll_sketch_agg_double(x, BRACKET_SKETCH_SIZE).alias("_sketch"),
    ]
    split_stats = (
        _aggregate_per_column(df, columns, *aggregates, only=is_finite)
        for df in splits.values()
    )
    sketches_df = materialize(_union_splits_with_index(split_stats))
    quartiles_df = compute_bracketed_quartiles(
        _cells(splits, columns).where(is_finite), sketches_df, group_keys
    )
    stats_df = sketches_df.join(quartiles_df, group_keys, "left").withColumn(
        "split", name_at(list(splits), "split")
    )
    return stats_df.select(
        "split",
        "feature",
        F.zeroifnull("n").alias("n"),
        "mean",
        "std",
        "min",
        *QUARTILES,
        "max",
    )


def describe_columns_approx(
    splits: dict[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Compute exact counts, means and ranges and approximate quartiles in one pass that shuffles only sketches."""
    x = finite_or_null("x")
    exact_aggs = {"n": F.count, "mean": F.avg, "min": F.min, "max": F.max}
    aggregates = [agg_fn(x).alias(name) for name, agg_fn in exact_aggs.items()]
    aggregates.append(F.kll_sketch_agg_double(x, QUANTILE_SKETCH_SIZE).alias("_sketch"))
    quartile_exprs = [
        f"if(n > 0, kll_sketch_get_quantile_double(_sketch, {probability}D), NULL) AS {name}"
        for name, probability in QUARTILES.items()
    ]
    stats_df = union_splits(
        {
            name: _aggregate_per_column(df, columns, *aggregates)
            for name, df in splits.items()
        }
    )
    return stats_df.selectExpr(
        "split", "feature", "coalesce(n, 0) AS n", "mean", "min", *quartile_exprs, "max"
    )


def count_distinct_approx(
    splits: dict[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Estimate distinct counts per split with HyperLogLog, and merge the sketches to estimate ``all_distinct``."""
    value_hash = F.when(
        F.col("x").isNotNull() & ~F.isnan("x"), F.xxhash64(F.col("x") + 0.0)
    )
    sketch = F.hll_sketch_agg(value_hash, COUNT_SKETCH_BITS).alias("_sketch")
    sketches_by_split = {
        name: _aggregate_per_column(df, columns, sketch) for name, df in splits.items()
    }
    estimate = F.hll_sketch_estimate("_sketch")
    split_counts = [
        F.max(F.when(F.col("split") == name, estimate)).alias(f"{name}_distinct")
        for name in splits
    ]
    overall_count = F.hll_sketch_estimate(F.hll_union_agg("_sketch")).alias(
        "all_distinct"
    )
    return (
        union_splits(sketches_by_split)
        .groupBy("feature")
        .agg(*split_counts, overall_count)
        .fillna(0)
    )


def compute_distribution_shift(
    train_df: DataFrame, test_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Measure the distribution shift of each column between the training and test data.

    ``shift`` is the change in mean, in training standard deviations. ``outside_share`` is the fraction of
    test values outside the training range.
    """
    x = finite_or_null("x")
    aggs = {"train_mean": F.avg, "_scale": scale_of, "_low": F.min, "_high": F.max}
    train_stats_df = _aggregate_per_column(
        train_df, columns, *[agg_fn(x).alias(name) for name, agg_fn in aggs.items()]
    )
    placeholder_df = build_name_table(test_df.sparkSession, columns).withColumn(
        "x", F.lit(None).cast("double")
    )
    # Safe to broadcast: the training statistics have only one row per column.
    joined_df = (
        melt(test_df, [], columns)
        .unionByName(placeholder_df)
        .drop("feature")
        .join(F.broadcast(train_stats_df), POSITION_COL)
    )
    return joined_df.groupBy(POSITION_COL, "feature").agg(
        F.first("train_mean").alias("train_mean"),
        F.avg(x).alias("test_mean"),
        ((F.avg(x) - F.first("train_mean")) / F.first("_scale")).alias("shift"),
        F.avg((~x.between(F.col("_low"), F.col("_high"))).cast("double")).alias(
            "outside_share"
        ),
    )


def _union_splits_with_index(splits: Iterable[DataFrame]) -> DataFrame:
    """Like ``union_splits``, but label each split with its index, which is faster to group by than its name."""
    return union(
        df.withColumn("split", F.lit(index)) for index, df in enumerate(splits)
    )


def _cells(splits: dict[str, DataFrame], columns: Sequence[str]) -> DataFrame:
    """Melt the splits into one row per value ``x``, with its column position and split index."""
    packed_df = _union_splits_with_index(
        df.select(pack_columns(columns).alias("_row")) for df in splits.values()
    )
    return melt(packed_df, ["split"], columns, "_row")


def _aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    *aggregates: Column,
    only: Column | str = "true",
) -> DataFrame:
    """Aggregate the values ``x`` that match ``only`` into one row per column, with its position and name."""
    grouped_batches = [
        melt(df, [], columns[offset : offset + _COLUMNS_PER_BATCH])
        .where(only)
        .groupBy((F.col(POSITION_COL) + offset).alias(POSITION_COL))
        for offset in range(0, len(columns), _COLUMNS_PER_BATCH)
    ]
    aggregated_df = union(batch.agg(*aggregates) for batch in grouped_batches)
    return build_name_table(df.sparkSession, columns).join(
        aggregated_df, POSITION_COL, "left"
    )
