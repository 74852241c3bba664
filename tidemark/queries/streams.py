"""Queries that backfill the streaming jobs from the stored tables in batches, restarting after each batch.

Each batch spans several years, so the tables here are partitioned by year instead of by month.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.models.examples import build_filled_examples
from tidemark.models.learners import Budget
from tidemark.operators.cleaning import LABEL, get_input_columns
from tidemark.plans.training import fit_and_save
from tidemark.queries.models import MODEL_ID, QUICK_STACK
from tidemark.sources.store import Store
from tidemark.sources.tables import read_days, read_table
from tidemark.streaming.daily_close import DailyCloseTable
from tidemark.streaming.feature_store import QuoteFeatureStore
from tidemark.streaming.forecasts import LiveForecastTable
from tidemark.streaming.indicators import LiveIndicatorTable
from tidemark.streaming.runner import deliveries, replay
from tidemark.streaming.scaler import RunningScaler


def stream_daily_close(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the quote feed and return each series' closing price for every business day with quotes."""
    closes = DailyCloseTable(Store.scratch(spark, "daily-closes"), period="year")
    replay(
        read_table(spark, folder, "quotes"), "received_at", closes.store, closes.start
    )
    return closes.read()


def stream_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Return the indicators emitted for each quote on arrival. Late quotes have null indicators."""
    indicators = LiveIndicatorTable(
        Store.scratch(spark, "live-indicators"), period="year"
    )
    replay(
        read_table(spark, folder, "quotes"),
        "received_at",
        indicators.store,
        indicators.start,
    )
    return indicators.read()


def stream_scaler_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all training rows and return the pooled scaler statistics and missing-value counts."""
    scaler = RunningScaler(Store.scratch(spark, "running-scaler"), period="year")
    replay(read_days(spark, folder), "row_id", scaler.store, scaler.start)
    return scaler.read()


def stream_scoring(
    spark: SparkSession, folder: str, budget: Budget = QUICK_STACK
) -> DataFrame:
    """Return the streaming and batch forecasts of the same saved ensemble for each test day."""
    train_df = read_days(spark, folder, "train")
    test_df = read_days(spark, folder, "test")
    store = Store.scratch(spark, "live-forecasts")
    ensemble = fit_and_save(
        build_filled_examples(train_df), budget.standard_settings(), store, MODEL_ID
    )
    forecasts = LiveForecastTable(store, ensemble, get_input_columns(train_df))
    replay(test_df, "row_id", store, forecasts.start)
    batch_forecasts = forecasts.at_once(test_df).select(
        "row_id", F.col(LABEL).alias(f"batch_{LABEL}")
    )
    return forecasts.read().join(batch_forecasts, "row_id", "left")


def incremental_feature_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each batch of quotes using only the stored state as history, and return the final feature table."""
    feature_store = QuoteFeatureStore(
        Store.scratch(spark, "quote-features"), period="year"
    )
    for quotes in deliveries(read_table(spark, folder, "quotes"), "received_at"):
        feature_store.apply(quotes)
    return feature_store.read()
