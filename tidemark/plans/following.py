"""Streaming job: incrementally updates one live table from an input directory of Parquet files."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.store import Store
from tidemark.streaming.daily_close import DailyCloseTable
from tidemark.streaming.feature_store import QuoteFeatureStore
from tidemark.streaming.indicators import LiveIndicatorTable
from tidemark.streaming.scaler import RunningScaler

# The scaler consumes daily training rows; the other tables consume quotes.
LIVE_TABLES = {
    "closes": DailyCloseTable,
    "indicators": LiveIndicatorTable,
    "features": QuoteFeatureStore,
    "scaler": RunningScaler,
}


def follow(
    spark: SparkSession,
    table: str,
    inbox: str,
    output_folder: str,
    every: str | None = None,
) -> DataFrame:
    """Ingest new files from ``inbox`` into a live table and return the updated table.

    If ``every`` is a trigger interval such as "1 minute", the job polls for new files until it is stopped.
    ``inbox`` must already contain at least one file so that the schema can be inferred.
    """
    live_table = LIVE_TABLES[table](Store(spark, output_folder))
    input_stream = spark.readStream.schema(spark.read.parquet(inbox).schema).parquet(
        inbox
    )
    live_table.start(input_stream, every).awaitTermination()
    return live_table.read()
