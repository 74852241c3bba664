"""Tests for splitting long series into balanced blocks and computing across block boundaries."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import assert_tables_equal, get_executed_plan
from tidemark import SeriesSpec, order_series
from tidemark.operators import indicators
from tidemark.operators.blocks import (
    BLOCK_COL,
    SAMPLES_PER_BLOCK,
    join_with_hot_key_broadcast,
)
from tidemark.operators.cleaning import build_quote_series
from tidemark.queries import indicators as indicator_queries
from tidemark.sources.tables import read_table

SPEC = SeriesSpec(("key",), ("time", "id"))


def make_skewed_series(spark, num_rows: int):
    """Build a skewed DataFrame with a third of the rows in series 0, half of which share one timestamp."""
    return spark.range(num_rows).selectExpr(
        "id",
        "if(id % 3 = 0, 0, 1 + id % 50) AS key",
        "if(id % 6 = 0, 7, id) AS time",
        "double(id % 11) AS x",
    )


@pytest.mark.side_by_side
def test_hot_series_is_split_into_balanced_consecutive_blocks(spark):
    series = order_series(make_skewed_series(spark, 600_000), SPEC)
    sort_key = F.struct(*SPEC.order)
    blocks = (
        series.split.groupBy("key", BLOCK_COL)
        .agg(F.count("*"), F.min(sort_key), F.max(sort_key))
        .orderBy(BLOCK_COL)
        .collect()
    )
    keys, block_ids, sizes, starts, ends = zip(*blocks, strict=True)
    assert set(keys) == {0}
    assert list(block_ids) == list(range(len(blocks)))
    assert sum(sizes) == 200_000
    assert max(sizes) < 600_000 / 10
    assert min(sizes[:-1]) >= SAMPLES_PER_BLOCK
    assert all(
        end < next_start for end, next_start in zip(ends, starts[1:], strict=False)
    )
    assert series.whole.count() == 400_000


@pytest.mark.side_by_side
def test_hot_key_of_identical_rows_deduplicates_to_one_row(spark, split_series):
    duplicates_df = spark.range(5_000).selectExpr("0 AS key", "1 AS time", "1 AS id")
    series = order_series(duplicates_df, SPEC, deduplicate=lambda df: df.distinct())
    assert [row.at for row in series.numbered("at").rows.collect()] == [0]


@pytest.mark.side_by_side
def test_table_without_keys_is_single_series(spark, either_layout):
    numbered_df = (
        order_series(spark.range(1_000), SeriesSpec((), ("id",))).numbered("at").rows
    )
    assert numbered_df.where("at = id").count() == 1_000


@pytest.mark.side_by_side
def test_rejects_null_keys(spark):
    with pytest.raises(ValueError, match="must not be null"):
        order_series(
            spark.range(3).selectExpr("nullif(id, 1) AS key", "id AS time", "id"), SPEC
        )


def test_chained_indicators_span_block_boundaries(spark, request):
    def compute_lagged_means():
        means = indicators.with_rolling_stats(
            order_series(make_skewed_series(spark, 3_000), SPEC), [60]
        )
        return indicators.lags(means, [50, 200], "roll_mean_60").rows

    expected = compute_lagged_means().toArrow()
    request.getfixturevalue("split_series")
    assert_tables_equal(compute_lagged_means(), expected)


@pytest.mark.usefixtures("split_series")
@pytest.mark.parametrize("limits", [{}, {"MOST_SPLIT_SERIES": 5, "MOST_CUTS": 12}])
def test_results_unchanged_when_long_series_exceed_list_or_broadcast_limits(
    spark, monkeypatch, limits
):
    for name, limit in {"MOST_LISTED_SERIES": 3, **limits}.items():
        monkeypatch.setattr(f"tidemark.operators.blocks.{name}", limit)
    df = make_skewed_series(spark, 12_000)
    window = Window.partitionBy("key")
    series = order_series(df, SPEC)
    assert not series.layout.long.are_few and series.whole.isEmpty()
    for _, sizes in (
        series.split.toPandas()
        .groupby("key")[BLOCK_COL]
        .value_counts()
        .sort_index()
        .groupby("key")
    ):
        assert list(sizes.index.get_level_values(BLOCK_COL)) == list(range(len(sizes)))
        assert SAMPLES_PER_BLOCK <= sizes.iloc[:-1].min() and sizes.max() <= 130
    lookup_df = spark.range(60).selectExpr("id AS key", "string(id) AS name")
    assert_tables_equal(
        join_with_hot_key_broadcast(df, lookup_df, ["key"]), df.join(lookup_df, "key")
    )
    expected = df.withColumns(
        {
            "so_far": F.sum("x").over(window.orderBy(*SPEC.order)),
            "n": F.count("*").over(window),
        }
    )
    actual = series.running_sum({"so_far": "x"}).with_totals(n=F.count("*")).rows
    assert_tables_equal(actual.select(*expected.columns), expected)


@pytest.mark.side_by_side
@pytest.mark.usefixtures("split_series")
def test_few_long_series_are_excluded_by_scan_filter_without_join(spark, odd_tables):
    quotes = read_table(spark, odd_tables, "quotes").where(
        "series_id NOT BETWEEN 2 AND 4"
    )
    plan = get_executed_plan(build_quote_series(quotes).whole)
    assert "Join" not in plan
    assert re.search(r"NOT \(series_id#\d+L = 1\)", plan)


@pytest.mark.side_by_side
def test_hot_key_broadcast_join_matches_regular_join(spark, either_layout):
    df = make_skewed_series(spark, 900)
    lookup_df = spark.range(20).selectExpr("id AS key", "string(id) AS name")
    assert_tables_equal(
        join_with_hot_key_broadcast(df, lookup_df, ["key"]), df.join(lookup_df, "key")
    )


@pytest.mark.side_by_side
def test_quote_scan_uses_column_pruning_and_predicate_pushdown(spark, medium_tables):
    plan = get_executed_plan(indicator_queries.lag_features(spark, medium_tables))
    assert "received_at" not in plan
    assert "IsNotNull(quoted_at)" in plan
