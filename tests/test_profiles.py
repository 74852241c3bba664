"""Test that approximate profiles stay within their error bounds and that correlations are exact in edge cases."""

import math

import numpy as np
import pandas as pd
import pytest

from tests import made_up
from tests.helpers import assert_tables_equal, run_sql
from tidemark.operators import profiling
from tidemark.operators.correlation import correlation_matrix
from tidemark.operators.quantiles import compute_bracketed_quartiles
from tidemark.plans.exploration import prune_collinear
from tidemark.queries import profiles, profiles_sql
from tidemark.sources.tables import read_splits

pytestmark = pytest.mark.side_by_side


def test_approx_profiles_on_edge_case_rows(spark, odd_tables):
    approx_df = profiles.describe_columns_approx(spark, odd_tables)
    exact_cols = ["split", "feature", "n", "mean", "min", "max"]
    assert_tables_equal(
        approx_df.select(*exact_cols),
        run_sql(profiles_sql.DESCRIBE_COLUMNS, odd_tables).select(exact_cols),
    )
    for row in approx_df.collect():
        assert_close_in_rank(
            row, pd.read_parquet(f"{odd_tables}/{row.split}_days.parquet")[row.feature]
        )


def test_approx_quartiles_stay_accurate_after_merging_many_sketches(spark):
    df = spark.range(0, 400_000, numPartitions=40).selectExpr(
        "double(id) AS u", "exp(id * 7919 % 613 / 50) AS v"
    )
    pdf = df.toPandas()
    for row in profiling.describe_columns_approx({"all": df}, df.columns).collect():
        assert_close_in_rank(row, pdf[row.feature])


def test_value_counts_describe_is_exact_on_edge_case_rows(spark, odd_tables):
    value_counts = profiling.ValueCounts.of(
        read_splits(spark, odd_tables), made_up.INPUT_COLUMNS
    ).materialized()
    assert_tables_equal(
        value_counts.describe(), run_sql(profiles_sql.DESCRIBE_COLUMNS, odd_tables)
    )


def test_bracketed_quartiles_are_exact_for_high_cardinality_and_ties(spark):
    df = spark.range(0, 100_002, numPartitions=5).selectExpr(
        "sqrt(id) AS many", "double(id % 2) AS tied"
    )
    pdf = df.toPandas()
    for row in profiling.describe_columns({"all": df}, df.columns).collect():
        assert row[2:] == pytest.approx(tuple(pdf[row.feature].describe()), abs=1e-9)


@pytest.mark.parametrize("misleading", ["x / 2", "x + 100"])
def test_brackets_widen_to_contain_quartiles_when_sketch_is_inaccurate(
    spark, misleading
):
    df = spark.range(1_002).selectExpr("int(id < 0) AS key", "double(id) AS x")
    agg_exprs = (
        "count(x) AS n",
        "min(x) AS min",
        "max(x) AS max",
        f"kll_sketch_agg_double({misleading}) AS _sketch",
    )
    sketch_df = df.selectExpr("max(key) AS key", *agg_exprs)
    assert compute_bracketed_quartiles(
        df, sketch_df, ["key"], margin=0.03
    ).collect() == [(0, 250.25, 500.5, 750.75)]


def test_approx_distinct_counts_on_edge_case_rows(spark, odd_tables):
    tables = {
        split: pd.read_parquet(f"{odd_tables}/{split}_days.parquet")
        for split in ("train", "test")
    }
    tables["all"] = pd.concat(tables.values())
    estimates = (
        profiles.distinct_counts_approx(spark, odd_tables)
        .toPandas()
        .set_index("feature")
    )
    for split, days in tables.items():
        exact_counts = days[made_up.INPUT_COLUMNS].nunique().to_dict()
        assert estimates[f"{split}_distinct"].to_dict() == pytest.approx(
            exact_counts, rel=0.05, abs=2
        )


def test_approx_distinct_counts_on_high_cardinality_and_all_nan_columns(spark):
    exprs = "id / 7 AS many", "double('nan') AS none"
    splits = {
        "a": spark.range(300_000).selectExpr(*exprs),
        "b": spark.range(200_000, 500_000).selectExpr(*exprs),
    }
    high_cardinality, all_nan = (
        profiling.count_distinct_approx(splits, ["many", "none"])
        .orderBy("feature")
        .collect()
    )
    assert high_cardinality[1:] == pytest.approx((300_000, 300_000, 500_000), rel=0.05)
    assert all_nan[1:] == (0, 0, 0)


def test_correlation_is_shift_invariant_and_null_when_constant_over_complete_pairs(
    spark,
):
    df = spark.range(0, 3_000, numPartitions=7).selectExpr(
        "1e9 + id % 10 AS high",
        "id % 10 AS low",
        "if(id % 2 = 0, 0.1, id) AS a",
        "if(id % 2 = 0, id, NULL) AS b",
    )
    matrix = {
        (row.col_a, row.col_b): (row.n, row.r)
        for row in correlation_matrix(df, df.columns).collect()
    }
    assert matrix["high", "low"] == (3_000, pytest.approx(1, abs=1e-9))
    assert matrix["a", "b"] == matrix["b", "a"] == (1_500, None)


@pytest.mark.parametrize("keep_first", [False, True])
def test_pruning_drops_same_columns_from_all_splits_and_preserves_rows(
    spark, odd_tables, store, keep_first
):
    splits = read_splits(spark, odd_tables)
    decisions = run_sql(profiles_sql.PRUNE_CORRELATED, odd_tables).to_pylist()
    dropped_cols = {
        row["feature"]
        for row in decisions
        if row["dropped_keep_first" if keep_first else "dropped"]
    }
    assert "features_2" in dropped_cols
    assert ("features_0" in dropped_cols) != keep_first
    prune_collinear(splits, store, keep_first)
    for split, split_df in splits.items():
        pruned_df = spark.read.parquet(f"{store.latest('pruned')}/{split}")
        assert (pruned_df.columns, pruned_df.count()) == (
            split_df.drop(*dropped_cols).columns,
            split_df.count(),
        )
    matrix_df = spark.read.parquet(f"{store.latest('pruned')}/correlation_matrix")
    assert (
        matrix_df.count() == (len(made_up.INPUT_COLUMNS) + 1 - len(dropped_cols)) ** 2
    )


def assert_close_in_rank(row, values: pd.Series) -> None:
    sorted_values = np.sort(values[np.isfinite(values)])
    for quartile, prob in ((row.q25, 0.25), (row.q50, 0.5), (row.q75, 0.75)):
        rank_bounds = np.clip(
            [math.floor((prob - 0.001) * row.n), math.ceil((prob + 0.001) * row.n) + 1],
            1,
            row.n,
        )
        assert (
            sorted_values[rank_bounds[0] - 1]
            <= quartile
            <= sorted_values[rank_bounds[1] - 1]
        )
