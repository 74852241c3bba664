"""Exact summary statistics and quantiles for groups of any size.

Spark's exact ``percentile`` collects a whole group into one buffer. This module instead aggregates rows
into value counts. Their cumulative sum, partitioned like any long series, locates the values at the two
ranks that each quantile is interpolated between.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.series import SeriesFrame, SeriesSpec, order_series
from tidemark.session import materialize

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
# The normalised rank error of a KLL sketch of this size rarely exceeds half this margin.
BRACKET_SKETCH_SIZE, BRACKET_MARGIN = 1_000, 0.005

_BRACKET_WIDENING_FACTOR = 16


def describe(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str = "x",
    quantiles: dict[str, float] = QUARTILES,
) -> DataFrame:
    """Compute ``n_rows``, ``n``, ``n_distinct``, ``mean``, ``std``, ``min``, quantiles and ``max`` per group.

    Values must be finite or null, and only ``n_rows`` includes nulls. Values are counted before any shuffle,
    which suits a few large groups.
    """
    return describe_counts(
        materialize(df.groupBy(*keys, F.col(value_col).alias("x")).count()),
        keys,
        quantiles,
    )


def describe_counts(
    counts_df: DataFrame, keys: Sequence[str], quantiles: dict[str, float] = QUARTILES
) -> DataFrame:
    """Compute the ``describe`` statistics from the ``count`` of each value ``x`` in each group."""
    sortable_df = counts_df.select(*keys, _null_to_infinity("x"), "count")
    return _summary(
        order_series(sortable_df, SeriesSpec(tuple(keys), ("_sorted",))), quantiles
    )


def describe_distinct(
    df: DataFrame, keys: Sequence[str], value_col: str = "x"
) -> DataFrame:
    """Compute the ``describe`` statistics over deduplicated rows.

    Normal-sized groups are shuffled only once, which suits many small groups.
    """

    def count_values(raw_df: DataFrame) -> DataFrame:
        return raw_df.distinct().groupBy(*keys, _null_to_infinity(value_col)).count()

    return _summary(
        order_series(
            df, SeriesSpec(tuple(keys), ("_sorted",)), deduplicate=count_values
        ),
        QUARTILES,
    )


def compute_bracketed_quartiles(
    values_df: DataFrame,
    sketches_df: DataFrame,
    keys: Sequence[str],
    margin: float = BRACKET_MARGIN,
) -> DataFrame:
    """Compute exact quartiles of each group's finite values ``x``, shuffling only the values near them.

    ``sketches_df`` is a materialized table with each group's ``n``, ``min``, ``max`` and KLL ``_sketch``. It is
    broadcast without the sketches, so the number of groups must be small, such as one per table column.

    Each bracket extends ``margin`` in normalised rank on either side of a quartile. Values outside the brackets
    are clamped to a bracket bound, which preserves the ranks inside. If the counts show that a bracket missed its
    quartile, the computation is retried with wider brackets, up to the full range.
    """
    if margin <= 0:
        raise ValueError("The margin must be above 0.")
    x = F.col("x")
    bounds = {}
    bound_counts = []
    bracket_checks = []
    for name, probability in QUARTILES.items():
        low_col = f"_low_{name}"
        high_col = f"_high_{name}"
        rank = (F.sum("count") - 1) * probability
        bounds |= {
            low_col: _approx_quantile(probability - margin),
            high_col: _approx_quantile(probability + margin),
        }
        bound_counts += [
            F.count_if(x < F.col(low_col)).alias(low_col),
            F.count_if(x <= F.col(high_col)).alias(high_col),
        ]
        bracket_checks.append(
            (F.sum(low_col) <= F.floor(rank)) & (F.sum(high_col) > F.ceil(rank))
        )
    clamp_exprs = [
        F.when(x <= F.col(f"_high_{name}"), F.greatest(x, f"_low_{name}"))
        for name in QUARTILES
    ]
    brackets_df = F.broadcast(
        sketches_df.where("n > 0").withColumns(bounds).select(*keys, *bounds)
    )
    grouped = values_df.join(brackets_df, list(keys)).groupBy(
        *keys, F.coalesce(*clamp_exprs, "_high_q75").alias("x")
    )
    counts_df = materialize(grouped.agg(F.count("*").alias("count"), *bound_counts))
    if (
        not counts_df.groupBy(*keys)
        .agg(F.least(*bracket_checks).alias("_holds"))
        .where("NOT _holds")
        .isEmpty()
    ):
        return compute_bracketed_quartiles(
            values_df, sketches_df, keys, margin * _BRACKET_WIDENING_FACTOR
        )
    return describe_counts(counts_df, keys).select(*keys, *QUARTILES)


def _approx_quantile(probability: float) -> Column:
    if 0 < probability < 1:
        return F.kll_sketch_get_quantile_double("_sketch", F.lit(probability))
    return F.col("min" if probability <= 0 else "max")


def _null_to_infinity(value_col: str) -> Column:
    """Replace nulls with infinity so they sort last. ``_summary`` gives them zero weight."""
    return F.coalesce(value_col, F.lit(float("inf"))).alias("_sorted")


def _summary(counts: SeriesFrame, quantiles: dict[str, float]) -> DataFrame:
    x = F.col("_x")
    weight = F.col("_weight")
    n = F.col("_n")
    cumulative_df = (
        counts.with_sql(
            {
                "_x": "nullif(_sorted, double('inf'))",
                "_weight": "if(_sorted < double('inf'), count, 0)",
            }
        )
        .running_sum({"_through": "_weight"})
        .with_totals(_n=F.sum(weight), _sum=F.sum(x * weight))
        .rows
    )
    deviation = x - F.try_divide("_sum", n)
    stddev = F.sqrt(F.try_divide(F.sum(weight * deviation * deviation), F.max(n) - 1))
    return cumulative_df.groupBy(*counts.keys).agg(
        F.sum("count").alias("n_rows"),
        F.max(n).alias("n"),
        F.count(x).alias("n_distinct"),
        F.when(F.count(x) == 1, F.min(x))
        .otherwise(F.max(F.try_divide("_sum", n)))
        .alias("mean"),
        F.when(F.count(x) > 1, stddev).when(F.max(n) > 1, 0.0).alias("std"),
        F.min(x).alias("min"),
        *[
            _interpolate_quantile(probability).alias(name)
            for name, probability in quantiles.items()
        ],
        F.max(x).alias("max"),
    )


def _interpolate_quantile(probability: float) -> Column:
    rank = (F.col("_n") - 1) * probability
    lower, upper = (
        F.min(F.when(F.col("_through") > round_fn(rank), F.col("_x")))
        for round_fn in (F.floor, F.ceil)
    )
    return lower + (upper - lower) * F.max(rank - F.floor(rank))
