"""Tests that streaming jobs handle duplicates across batches, out-of-order data and crashes."""

from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader, DataFrameWriter

from tests import made_up
from tests.helpers import assert_tables_equal, load_clean_days, run_sql
from tidemark.cli import main
from tidemark.queries import streams, streams_sql
from tidemark.session import materialize
from tidemark.sources.store import Store
from tidemark.sources.tables import read_days, read_table
from tidemark.streaming.daily_close import DailyCloseTable
from tidemark.streaming.feature_store import QuoteFeatureStore
from tidemark.streaming.indicators import LiveIndicatorTable
from tidemark.streaming.runner import MAX_FILTERED_DELIVERIES, deliveries, start_stream
from tidemark.streaming.scaler import RunningScaler

side_by_side = pytest.mark.side_by_side


@side_by_side
def test_deliveries_contain_each_row_once_in_arrival_order(spark, odd_tables):
    quotes = read_table(spark, odd_tables, "quotes")
    first, second, third = (
        batch.toPandas().received_at for batch in deliveries(quotes, "received_at")
    )
    assert len(first) + len(second) + len(third) == quotes.count()
    assert first.max() < second.min() <= second.max() < third.min()


@side_by_side
@pytest.mark.parametrize(
    "count", [MAX_FILTERED_DELIVERIES, MAX_FILTERED_DELIVERIES + 1]
)
def test_source_table_is_copied_only_above_delivery_limit(spark, odd_tables, count):
    quotes = read_table(spark, odd_tables, "quotes")
    batches = deliveries(quotes, "received_at", count)
    assert sum(batch.count() for batch in batches) == quotes.count()
    assert (batches[0].inputFiles() == quotes.inputFiles()) == (
        count == MAX_FILTERED_DELIVERIES
    )


def test_live_indicators_materialize_each_batch_once(spark, store, monkeypatch):
    row_counts = []

    def materialize_spy(df):
        row_counts.append((materialized_df := materialize(df)).count())
        return materialized_df

    for module in ("runner", "indicators"):
        monkeypatch.setattr(f"tidemark.streaming.{module}.materialize", materialize_spy)
    time_expr = "timestamp_ntz'2024-01-01 12:00:00' + make_dt_interval(0, 0, id)"
    columns = [
        "id AS quote_id",
        "id % 4 AS series_id",
        f"{time_expr} AS quoted_at",
        f"{time_expr} AS received_at",
    ]
    quotes = spark.range(200).selectExpr(*columns, "sin(id) AS price")
    LiveIndicatorTable(store).start(write_to_stream(store, quotes)).awaitTermination()
    assert sum(row_counts) == LiveIndicatorTable(store).read().count() == 200


@side_by_side
@pytest.mark.parametrize("published", [False, True])
def test_batch_is_written_exactly_once_after_crash(spark, store, published):
    def crash(df, batch_id):
        if published:
            store.write("numbers", df, batch_id)
        raise RuntimeError

    stream = write_to_stream(store, spark.range(10))
    with pytest.raises(StreamingQueryException):
        start_stream(stream, store, "numbers", crash).awaitTermination()
    start_stream(
        stream,
        store,
        "numbers",
        lambda df, batch_id: store.write("numbers", df, batch_id),
    ).awaitTermination()
    assert store.read_all("numbers", "id bigint").count() == 10


@side_by_side
def test_daily_closes_are_unaffected_by_arrival_order_or_duplicates(
    spark, odd_tables, store
):
    closes = DailyCloseTable(store)
    first, second, third = deliveries(
        read_table(spark, odd_tables, "quotes"), "received_at"
    )
    for batch in (third, first.union(third), second):
        closes.start(write_to_stream(store, batch)).awaitTermination()
    assert_tables_equal(
        closes.read(), run_sql(streams_sql.STREAM_DAILY_CLOSE, odd_tables)
    )


def test_daily_close_query_deduplicates_out_of_order_quotes(
    spark, odd_tables, monkeypatch
):
    def deliver_newest_first(df, arrival_col):
        first, second, third = deliveries(df, arrival_col)
        return [third, first.union(third), second.union(first)]

    monkeypatch.setattr("tidemark.streaming.runner.deliveries", deliver_newest_first)
    assert_tables_equal(
        streams.stream_daily_close(spark, odd_tables),
        run_sql(streams_sql.STREAM_DAILY_CLOSE, odd_tables),
    )


@side_by_side
def test_follow_indicators_deduplicates_out_of_order_quotes(spark, odd_tables, store):
    first, second, third = deliveries(
        read_table(spark, odd_tables, "quotes"), "received_at"
    )
    for batch in (third, first.union(third), second.union(first), first):
        write_to_stream(store, batch)
        main(["follow", "indicators", f"{store.root}/inbox", store.root])
    expected = run_sql(streams_sql.STREAM_INDICATORS, odd_tables).select(
        ["quote_id", "x"]
    )
    assert_tables_equal(
        LiveIndicatorTable(store).read().select("quote_id", "x"), expected
    )


@side_by_side
@pytest.mark.parametrize(
    "live_table", [DailyCloseTable, LiveIndicatorTable, QuoteFeatureStore]
)
def test_incremental_write_size_is_independent_of_history_length(
    spark, tmp_path, live_table
):
    def make_quotes(start_day: int, end_day: int):
        time_expr = (
            "timestamp_ntz'2024-12-31 12:00:00' + make_dt_interval(floor(id / 4))"
        )
        columns = [
            "id AS quote_id",
            "pmod(id, 4) AS series_id",
            f"{time_expr} AS quoted_at",
            f"{time_expr} AS received_at",
        ]
        return spark.range(4 * start_day, 4 * end_day).selectExpr(
            *columns, "sin(id) AS price"
        )

    def count_rows_written(history_days: int) -> int:
        store = Store(spark, f"{tmp_path}/{history_days}")
        for batch in (make_quotes(-history_days, 0), make_quotes(0, 1)):
            live_table(store, "year").start(
                write_to_stream(store, batch)
            ).awaitTermination()
        return sum(
            pq.read_metadata(file).num_rows
            for file in Path(store.root).glob("*/v000001-*/**/*.parquet")
        )

    assert 0 < count_rows_written(30) == count_rows_written(700)


@side_by_side
def test_live_indicators_deduplicate_across_batches(spark, odd_tables, store):
    first, second = deliveries(
        read_table(spark, odd_tables, "quotes"), "received_at", 2
    )
    for batch in (first, first.union(second)):
        LiveIndicatorTable(store).start(
            write_to_stream(store, batch)
        ).awaitTermination()
    assert_tables_equal(
        LiveIndicatorTable(store).read(),
        run_sql(streams_sql.STREAM_INDICATORS, odd_tables),
    )


@side_by_side
def test_running_scaler_ignores_redelivered_rows_and_saves_after_each_batch(
    spark, odd_tables, store
):
    first, second = deliveries(read_days(spark, odd_tables), "row_id", 2)
    for batch in (
        first,
        second.union(first.withColumn("row_id", first.row_id + 10_000)),
    ):
        RunningScaler(store).start(write_to_stream(store, batch)).awaitTermination()
    assert_tables_equal(
        RunningScaler(store).read(),
        run_sql(streams_sql.STREAM_SCALER_STATS, odd_tables),
    )
    assert list(store.versions("running_scaler")) == [0, 1]


@side_by_side
def test_late_arriving_quotes_update_stored_features(spark, odd_tables, store):
    first, second, third = deliveries(
        read_table(spark, odd_tables, "quotes"), "received_at"
    )
    for batch in (third, first, second, second):
        QuoteFeatureStore(store).apply(batch)
    assert_tables_equal(
        QuoteFeatureStore(store).read(),
        run_sql(streams_sql.INCREMENTAL_FEATURE_UPSERT, odd_tables),
    )
    assert len(store.versions("quote_features")) == 3


def test_feature_store_writes_batch_only_as_new_quotes_features_and_upserted_rows(
    spark, store, monkeypatch
):
    time_expr = "timestampadd(MINUTE, id, TIMESTAMP_NTZ'2024-01-02 08:00') AS quoted_at"
    quotes = spark.range(3_000).selectExpr(
        "id AS quote_id", "id % 2 AS series_id", time_expr, "1D + id % 11 AS price"
    )
    row_counts = []
    write_parquet = DataFrameWriter.parquet

    def write_spy(writer, path):
        write_parquet(writer, path)
        row_counts.extend(
            pq.read_metadata(file).num_rows
            for file in Path(path.removeprefix("file:")).rglob("*.parquet")
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    QuoteFeatureStore(store).apply(quotes)
    assert sum(row_counts) // 3_000 == 3
    tails_df = store.read_last("quote_features", "quote_id bigint", "tails")
    assert sorted(row.quote_id for row in tails_df.collect()) == list(
        range(3_000 - 2 * 14, 3_000)
    )


def test_old_partitions_are_read_only_for_late_quote_after_long_gap(
    spark, store, tmp_path, monkeypatch
):
    timestamps = [
        *pd.date_range("2020-01-01", periods=30),
        *pd.date_range("2024-01-02", periods=20),
    ]
    timestamps = [
        ts.to_pydatetime() for ts in (*timestamps, pd.Timestamp("2024-01-03"))
    ]
    rows = [
        (quote_id, 1, ts, ts, quote_id * 7 % 11 + 1.0)
        for quote_id, ts in enumerate(timestamps)
    ]
    quotes = made_up.table(
        "quote_id long, series_id long, quoted_at time, received_at time, price double",
        rows,
    )
    folder = made_up.write_tables(tmp_path, {"quotes": quotes})
    feature_store = QuoteFeatureStore(store)
    read_paths = []
    read_parquet = DataFrameReader.parquet

    def read_spy(reader, *paths):
        read_paths.extend(paths)
        return read_parquet(reader, *paths)

    def reads_oldest_partition(batch_filter: str) -> bool:
        read_paths.clear()
        feature_store.apply(read_table(spark, folder, "quotes").where(batch_filter))
        return any(path.endswith("period=2020-01-01") for path in read_paths)

    monkeypatch.setattr(DataFrameReader, "parquet", read_spy)
    batch_filters = ("quote_id < 30", "quote_id BETWEEN 30 AND 49", "quote_id = 50")
    assert list(map(reads_oldest_partition, batch_filters)) == [False, False, True]
    assert_tables_equal(
        feature_store.read(), run_sql(streams_sql.INCREMENTAL_FEATURE_UPSERT, folder)
    )


@side_by_side
def test_streaming_forecasts_match_batch_forecasts(spark, odd_tables):
    forecasts = streams.stream_scoring(spark, odd_tables).toPandas()
    assert sorted(forecasts.row_id) == sorted(
        load_clean_days(odd_tables, "test").row_id
    )
    assert forecasts.to_predict.equals(forecasts.batch_to_predict)
    assert forecasts.to_predict.nunique() > 1


def write_to_stream(store: Store, df):
    df.write.mode("append").parquet(f"{store.root}/inbox")
    return store.spark.readStream.schema(df.schema).parquet(f"{store.root}/inbox")
