"""Exploratory data analysis job: writes the source table for each EDA chart and a per-series summary."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.numeric import quoted
from tidemark.operators import correlation, dependence, profiling, spectrum
from tidemark.operators.cleaning import (
    DAY_ID_COLUMNS,
    LABEL,
    build_day_series,
    get_input_columns,
    build_raw_series,
    require_label,
    get_value_columns,
)
from tidemark.operators.filling import fill_gaps
from tidemark.operators.indicators import with_centered_average
from tidemark.operators.lowess import lowess
from tidemark.operators.reshaping import names_to_array, union_splits
from tidemark.operators.seasonal import SeasonalModel
from tidemark.session import materialize, run_concurrently, temporary_tables
from tidemark.sources.store import Store
from tidemark.sources.tables import read_splits


@temporary_tables()
def explore(spark: SparkSession, input_folder: str, output_folder: str) -> DataFrame:
    """Write the profiling and diagnostic tables, and return the ``summary`` table with one row per series."""
    splits = read_splits(spark, input_folder)
    store = Store(spark, output_folder)
    train = require_label(splits["train"])
    input_columns = get_input_columns(train)
    value_columns = {name: get_value_columns(df) for name, df in splits.items()}
    labels = fill_gaps(
        build_day_series(train, [LABEL]).with_columns({"x": F.col(LABEL)}), ["x"]
    ).materialized()
    seasonal_model = SeasonalModel.of(labels, LABEL)
    shared_tasks = [
        partial(materialize, seasonal_model.coefficients()),
        profiling.ValueCounts.of(splits, input_columns).materialized,
    ]
    coefficients, value_counts = run_concurrently(spark, shared_tasks)
    trend_columns = [
        *DAY_ID_COLUMNS,
        "x",
        "slope",
        "intercept",
        "trend",
        "moving_average",
    ]
    builders = {
        "missing_cells": lambda: profiling.missing_cells(splits, value_columns),
        "column_statistics": value_counts.describe,
        "distinct_counts": value_counts.distinct,
        "trend": lambda: with_centered_average(
            dependence.with_linear_trend(labels)
        ).rows.select(*trend_columns),
        "lag_lines": lambda: dependence.fit_lag_regression(labels),
        "lag_curves": lambda: lowess(
            dependence.build_lagged_pairs(labels).dropna(),
            ["series_id", "lag"],
            "row_id",
        ),
        "autocorrelation": lambda: dependence.autocorrelation(labels),
        "partial_autocorrelation": lambda: dependence.partial_autocorrelation(labels),
        "periodogram": lambda: spectrum.periodogram(labels),
        "seasonal_fit": lambda: seasonal_model.fitted(coefficients),
        "seasonal_forecast": lambda: seasonal_model.forecast(coefficients),
        "correlation_matrix": lambda: correlation.correlation_matrix(
            train, value_columns["train"]
        ),
        "high_correlation_pairs": lambda: correlation.find_high_correlations_by_series(
            build_raw_series(train), value_columns["train"]
        ),
    }

    def write_table(name: str) -> tuple[str, DataFrame]:
        return name, store.write(name, builders[name]())

    tables = dict(
        run_concurrently(spark, [partial(write_table, name) for name in builders])
    )
    matrix = tables["correlation_matrix"]
    drop_flags = store.write(
        "collinear_inputs",
        correlation.collinear_inputs(matrix, value_columns["train"], input_columns),
    )
    store.write(
        "pruned_correlation_matrix",
        _exclude_features(matrix, _collect_dropped_features(drop_flags)),
    )
    return store.write("summary", _summary(splits, tables))


@temporary_tables()
def prune_collinear(
    splits: dict[str, DataFrame], store: Store, keep_first: bool = False
) -> DataFrame:
    """Write each split without the features that are nearly collinear in the training set, and return the drop flags.

    Both features in a pair are dropped unless ``keep_first`` is set. Pairs can include the label, which is never dropped.
    """
    train = splits["train"]
    value_columns = get_value_columns(train)
    matrix = materialize(correlation.correlation_matrix(train, value_columns))
    drop_flags = store.write(
        "collinear_inputs",
        correlation.collinear_inputs(matrix, value_columns, get_input_columns(train)),
    )
    dropped_features = _collect_dropped_features(drop_flags, keep_first)
    tables = {name: df.drop(*dropped_features) for name, df in splits.items()}
    tables["correlation_matrix"] = _exclude_features(matrix, dropped_features)
    store.write_parts("pruned", tables)
    return drop_flags


def _collect_dropped_features(
    drop_flags: DataFrame, keep_first: bool = False
) -> list[str]:
    return [
        row.feature
        for row in drop_flags.where(
            "dropped_keep_first" if keep_first else "dropped"
        ).collect()
    ]


def _exclude_features(matrix: DataFrame, columns: list[str]) -> DataFrame:
    return matrix.where(
        ~F.arrays_overlap(F.array("col_a", "col_b"), names_to_array(columns))
    )


def _summary(splits: dict[str, DataFrame], tables: dict[str, DataFrame]) -> DataFrame:
    peaks = spectrum.find_strongest_cycles(tables["periodogram"], ["series_id"], 1)
    aggregations = (
        (tables["trend"], "max(slope) AS trend_slope"),
        (tables["autocorrelation"].where("lag = 1"), "max(r) AS lag1_r"),
        (tables["partial_autocorrelation"].where("lag = 2"), "max(pacf) AS pacf_2"),
        (peaks, "max(frequency) AS peak_frequency"),
        (tables["seasonal_fit"], "avg(residual * residual) AS seasonal_mse"),
        (tables["high_correlation_pairs"], "count(*) AS high_pairs"),
    )
    summary = _count_rows_and_missing(splits)
    for df, agg_expr in aggregations:
        summary = summary.join(
            df.groupBy("series_id").agg(F.expr(agg_expr)), "series_id", "left"
        )
    return summary.fillna({"high_pairs": 0})


def _count_rows_and_missing(splits: dict[str, DataFrame]) -> DataFrame:
    """Count the raw rows and the null or NaN values in each split, per series."""

    def count_missing_per_row(df: DataFrame) -> DataFrame:
        null_checks = ", ".join(
            f"isnull(nanvl({quoted(name)}, NULL))" for name in get_value_columns(df)
        )
        return df.selectExpr(
            "series_id", f"size(array_remove(array({null_checks}), false)) AS missing"
        )

    missing_counts = union_splits(
        {name: count_missing_per_row(df) for name, df in splits.items()}
    )
    return missing_counts.groupBy("series_id").agg(
        *[F.expr(f"count_if(split = '{name}') AS {name}_rows") for name in splits],
        *[
            F.expr(f"sum(if(split = '{name}', missing, 0)) AS {name}_missing")
            for name in splits
        ],
    )
