"""Profiling and correlation queries on the raw tables, including duplicate and undated daily rows."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.numeric import finite_or_null
from tidemark.operators import calendar, correlation, profiling
from tidemark.operators.cleaning import (
    get_input_columns,
    build_raw_series,
    get_value_columns,
)
from tidemark.operators.quantiles import describe_distinct
from tidemark.operators.reshaping import POSITION_COL, union
from tidemark.plans.exploration import prune_collinear
from tidemark.sources.store import Store
from tidemark.sources.tables import column_notes, read_days, read_splits, read_table


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shape of each split and the counts of missing and infinite values per column."""
    splits = read_splits(spark, folder)
    return profiling.missing_cells(
        splits, {split: get_value_columns(days) for split, days in splits.items()}
    )


def describe_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact mean, standard deviation, range and quartiles of every input column in each split."""
    return profiling.describe_columns(*_read_splits_and_input_columns(spark, folder))


def describe_columns_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every input column in one pass, approximating quartiles to a relative rank error of 0.001."""
    return profiling.describe_columns_approx(
        *_read_splits_and_input_columns(spark, folder)
    )


def distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct values per input column and split, to distinguish categorical from continuous features."""
    return profiling.ValueCounts.of(
        *_read_splits_and_input_columns(spark, folder)
    ).distinct()


def distinct_counts_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each input column's distinct count in one pass, per split and across both splits."""
    return profiling.count_distinct_approx(
        *_read_splits_and_input_columns(spark, folder)
    )


def describe_series(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact statistics of finite prices per series, deduplicating quotes and keeping null timestamps."""
    quotes = read_table(spark, folder, "quotes").select(
        "quote_id", "series_id", finite_or_null("price").alias("x")
    )
    return describe_distinct(quotes, ["series_id"]).withColumnRenamed(
        "n_rows", "n_quotes"
    )


def train_test_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each input column's drift between train and test, and attach its data dictionary entry."""
    splits, input_columns = _read_splits_and_input_columns(spark, folder)
    shifts = profiling.compute_distribution_shift(
        splits["train"], splits["test"], input_columns
    )
    annotated_shifts = shifts.join(
        column_notes(read_table(spark, folder, "column_notes")), POSITION_COL, "left"
    )
    return annotated_shifts.select(
        "feature",
        "label",
        "description",
        "train_mean",
        "test_mean",
        "shift",
        "outside_share",
    )


def calendar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing business days in each series. Row-based lags and weekly terms assume there are no gaps."""
    days = union(
        days.select("series_id", "dates")
        for days in read_splits(spark, folder).values()
    )
    return calendar.calendar_gaps(days, ["series_id"], "dates")


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations of the training columns, including the label, with all series pooled."""
    days = read_days(spark, folder)
    return correlation.correlation_matrix(days, get_value_columns(days))


def high_correlation_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of training columns that are highly, but not perfectly, correlated within a series."""
    days = read_days(spark, folder)
    return correlation.find_high_correlations_by_series(
        build_raw_series(days), get_value_columns(days)
    )


def prune_correlated(spark: SparkSession, folder: str) -> DataFrame:
    """Write both splits without their nearly collinear input columns, and report whether each was dropped."""
    return prune_collinear(read_splits(spark, folder), Store.scratch(spark, "pruned"))


def _read_splits_and_input_columns(
    spark: SparkSession, folder: str
) -> tuple[dict[str, DataFrame], list[str]]:
    splits = read_splits(spark, folder)
    return splits, get_input_columns(splits["train"])
