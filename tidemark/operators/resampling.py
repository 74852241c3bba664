"""Resample irregular time series to one value per series and business day."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import (
    business_day_from_number,
    business_day_number,
    is_business_day,
)
from tidemark.functions.numeric import finite_or_null
from tidemark.operators.blocks import BLOCK_COL
from tidemark.operators.cleaning import clean_quotes
from tidemark.operators.series import (
    SeriesFrame,
    SeriesSpec,
    build_bounded_series,
    build_aggregated_series,
)


def filter_tradable_quotes(quotes_df: DataFrame) -> DataFrame:
    """Keep quotes with a finite price ``x`` on a business day, adding the date as ``dates``. Supports streaming."""
    cleaned_df = clean_quotes(quotes_df).withColumn("dates", F.to_date("quoted_at"))
    return cleaned_df.where(F.col("x").isNotNull() & is_business_day("dates"))


def get_last_quote_per_day(quotes_df: DataFrame, n_quotes: Column) -> DataFrame:
    """Return the latest quote and the sum of ``n_quotes`` per series and day, breaking ties by highest ``quote_id``."""
    latest_quote = F.max(F.struct("quoted_at", "quote_id", "x")).alias("_latest")
    daily_df = quotes_df.groupBy("series_id", "dates").agg(
        F.sum(n_quotes).alias("n_quotes"), latest_quote
    )
    return daily_df.select("series_id", "dates", "n_quotes", "_latest.*")


def daily_closes(quotes_df: DataFrame) -> SeriesFrame:
    """Return ``close`` and ``n_quotes`` for every business day from a series' first quote to its last.

    Days without quotes are forward-filled with the previous close. The length of each output series is
    bounded by the number of business days, regardless of quote volume.
    """
    spec = SeriesSpec(("series_id",), ("dates",))
    daily_series = build_aggregated_series(
        filter_tradable_quotes(quotes_df),
        spec,
        lambda df: get_last_quote_per_day(df.distinct(), F.lit(1)),
    )
    quote_day = business_day_number("dates")
    fill_end_day = F.coalesce(
        F.lead(quote_day).over(daily_series.window) - 1, quote_day
    )
    filled_df = (
        daily_series.with_columns({"_held_until": fill_end_day})
        .whole.withColumn("_day", F.explode(F.sequence(quote_day, "_held_until")))
        .select(
            "series_id",
            BLOCK_COL,
            business_day_from_number(F.col("_day")).alias("dates"),
            F.when(F.col("_day") == quote_day, F.col("n_quotes"))
            .otherwise(0)
            .alias("n_quotes"),
            F.col("x").alias("close"),
        )
    )
    return replace(daily_series, whole=filled_df)


def compute_daily_totals(
    df: DataFrame, key_col: str, time_col: str, amount_col: str
) -> SeriesFrame:
    """Compute the exact sum ``x`` of monetary amounts per ``series`` and business day (``dates``).

    Amounts are summed as decimals rounded to cents, because floating-point error could make an unchanged
    daily total look like a change.
    """
    amount = finite_or_null(amount_col).cast("decimal(28, 2)")
    valid_df = df.select(
        F.col(key_col).alias("series"),
        F.to_date(time_col).alias("dates"),
        amount.alias("_amount"),
    ).dropna()
    grouped = valid_df.where(is_business_day("dates")).groupBy("series", "dates")
    return build_bounded_series(
        grouped.agg(F.sum("_amount").cast("double").alias("x")),
        SeriesSpec(("series",), ("dates",)),
    )
