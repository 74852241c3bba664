"""Helpers for exactly-once streaming writes to a store and for replaying a table as a stream."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.session import (
    materialize,
    get_parallelism,
    new_temp_path,
    temporary_tables,
)
from tidemark.sources.store import Store, UpsertTable

# A replay uses at least MIN_DELIVERIES batches, and more if tasks would otherwise exceed MAX_ROWS_PER_TASK.
MIN_DELIVERIES = 3
MAX_ROWS_PER_TASK = 2_000_000

# Up to this many batches, scanning the table once per batch is cheaper than writing a partitioned copy.
MAX_FILTERED_DELIVERIES = 12


def start_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    apply_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
    preprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
    store_batches: bool = True,
) -> StreamingQuery:
    """Start or resume a stream in which ``apply_batch`` commits each micro-batch as a version of ``name``.

    After a crash Spark replays the last batch; it is skipped if its version was already committed. The
    query stops once it has processed all available data, unless ``trigger_interval`` is set (e.g. "1 minute").
    Each batch passes through ``preprocess`` and, with ``store_batches``, is materialized before it is applied.
    """

    @temporary_tables()
    def apply_once(batch_df: DataFrame, batch_id: int) -> None:
        if store.has_version(name, batch_id):
            return
        batch_df = (
            materialize(preprocess(batch_df)) if store_batches else preprocess(batch_df)
        )
        if not batch_df.isEmpty():
            apply_batch(batch_df, batch_id)

    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{store.root}/checkpoints/{name}"
    )
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return writer.trigger(**trigger).foreachBatch(apply_once).start()


def deduplicate_batch(
    batch_df: DataFrame, seen_table: UpsertTable, dedup_keys: list[str]
) -> DataFrame:
    """Deduplicate a batch on ``dedup_keys`` and drop rows that any earlier batch wrote to ``seen_table``.

    A duplicate has the same event time as its original, so only stored rows for the batch's dates are read. There
    is no lateness limit, and the stream needs neither a watermark nor a state store.
    """
    new_df = batch_df.dropDuplicates(dedup_keys).join(
        seen_table.read(like=batch_df), dedup_keys, "left_anti"
    )
    return materialize(new_df.select(batch_df.columns))


def exclude_seen_rows(
    batch_df: DataFrame, seen_table: UpsertTable, dedup_keys: list[str]
) -> DataFrame:
    """Like ``deduplicate_batch``, but keep duplicates within the batch, so only the keys need to be shuffled."""
    seen_keys_df = materialize(
        seen_table.read(like=batch_df)
        .select(dedup_keys)
        .join(batch_df.select(dedup_keys), dedup_keys, "left_semi")
    )
    return batch_df.join(seen_keys_df, dedup_keys, "left_anti").select(batch_df.columns)


def deliveries(
    df: DataFrame, arrival_col: str, num_batches: int | None = None
) -> list[DataFrame]:
    """Split ``df`` into similarly sized batches by consecutive ranges of ``arrival_col``, which must be non-null.

    With few batches, each is a filter on ``df``. With many, ``df`` is first written once, partitioned by batch.
    """
    spark = df.sparkSession
    if num_batches is None:
        num_batches = max(
            MIN_DELIVERIES,
            math.ceil(df.count() / (get_parallelism(spark) * MAX_ROWS_PER_TASK)),
        )
    quantiles = F.percentile_approx(
        arrival_col, [i / num_batches for i in range(1, num_batches)], 30 * num_batches
    )
    (boundaries,) = df.agg(quantiles.cast("array<string>")).first()
    boundary_checks = [
        F.col(arrival_col) >= F.lit(boundary).cast(df.schema[arrival_col].dataType)
        for boundary in boundaries or []
    ]

    def build_bisect_expr(low: int, high: int) -> Column:
        mid = (low + high) // 2
        if low == high:
            return F.lit(low)
        return F.when(boundary_checks[mid], build_bisect_expr(mid + 1, high)).otherwise(
            build_bisect_expr(low, mid)
        )

    tagged_df = df.withColumn("delivery", build_bisect_expr(0, len(boundary_checks)))
    if num_batches > MAX_FILTERED_DELIVERIES:
        staging_dir = new_temp_path(spark, "deliveries")
        tagged_df.hint("rebalance", "delivery").write.partitionBy("delivery").parquet(
            staging_dir
        )
        tagged_df = spark.read.schema(tagged_df.schema).parquet(staging_dir)
    return [
        tagged_df.where(F.col("delivery") == i).drop("delivery")
        for i in range(len(boundary_checks) + 1)
    ]


def replay(
    df: DataFrame,
    arrival_col: str,
    store: Store,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Backfill a streaming job from a table. The query stops after each batch and resumes from its checkpoint."""
    source_dir = f"{store.root}/inbox"
    for batch_df in deliveries(df, arrival_col):
        batch_df.write.mode("append").parquet(source_dir)
        start_query(
            store.spark.readStream.schema(df.schema).parquet(source_dir)
        ).awaitTermination()
