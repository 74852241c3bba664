"""Technical indicator queries for quotes, daily closes and daily revenue.

Quotes are ordered within each series by timestamp and then by id. Duplicate messages are removed, quotes
without a timestamp are dropped, and ``x`` holds the price when it is finite.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import indicators, smoothing
from tidemark.operators.cleaning import (
    QUOTE_COLUMNS,
    QUOTE_SPEC,
    build_quote_series,
    clean_quotes,
)
from tidemark.operators.profiling import head
from tidemark.operators.resampling import daily_closes, compute_daily_totals
from tidemark.operators.screening import (
    get_latest_indicators,
    with_technical_indicators,
)
from tidemark.operators.series import SeriesFrame
from tidemark.sources.tables import read_table


def series_head(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five quotes of each series."""
    return head(clean_quotes(read_table(spark, folder, "quotes")), QUOTE_SPEC)


def fill_quote_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each quote's forward-filled, backward-filled and final imputed price, with no limit on gap length."""
    series = _read_quote_series(spark, folder).carry(
        {"forward": "x"}, {"backward": "x"}
    )
    return series.rows.withColumn(
        "filled", F.coalesce("forward", "backward", F.lit(0.0))
    )


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each quote with the prices at lags 1, 2 and 5."""
    return indicators.lags(_read_quote_series(spark, folder)).rows


def rolling_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rolling mean and standard deviation over the last 3 and 5 quotes."""
    return indicators.with_rolling_stats(_read_quote_series(spark, folder)).rows


def log_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the first difference and log difference between consecutive quotes."""
    return indicators.differences(_read_quote_series(spark, folder)).rows


def rate_of_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the return since the previous quote and the percentage change over 5 and 21 quotes."""
    return indicators.rates_of_change(_read_quote_series(spark, folder)).rows


def centered_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the centered moving average over 261 quotes (one business year for daily data)."""
    return indicators.with_centered_average(_read_quote_series(spark, folder)).rows


def macd(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 12- and 26-quote exponential moving averages, the MACD line and its signal line."""
    return smoothing.macd(_read_quote_series(spark, folder)).rows.select(
        *QUOTE_COLUMNS, "ema_12", "ema_26", "macd", "macd_signal"
    )


def rsi(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the relative strength index over the last 14 quotes."""
    return indicators.rsi(_read_quote_series(spark, folder)).rows


def bollinger_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Bollinger bands (20 quotes, two standard deviations) and their relative width."""
    return indicators.bollinger_bands(_read_quote_series(spark, folder)).rows


def volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute annualised volatility over 5, 21 and 63 returns, and the short-to-long window ratios."""
    return indicators.volatility(_read_quote_series(spark, folder)).rows


def rolling_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the price's rolling z-score over 5, 21 and 63 quotes as a mean-reversion signal."""
    return indicators.zscores(_read_quote_series(spark, folder)).rows


def momentum_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each price change's direction and streak id, with flags for three consecutive increases or decreases."""
    momentum = indicators.momentum(_read_quote_series(spark, folder))
    return momentum.rows.select(
        *QUOTE_COLUMNS, "direction", "streak", "up_days", "down_days"
    )


def indicator_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the indicators at each series' latest non-null price, and its position relative to the Bollinger bands."""
    return get_latest_indicators(_read_quote_series(spark, folder))


def daily_close(spark: SparkSession, folder: str) -> DataFrame:
    """Resample quotes to exactly one closing price per series and business day, as the daily jobs expect."""
    return daily_closes(read_table(spark, folder, "quotes")).rows


def daily_technical_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Compute RSI, MACD, Bollinger bands and rates of change for each series' daily closes."""
    return with_technical_indicators(
        daily_closes(read_table(spark, folder, "quotes")), "close"
    ).rows


def revenue_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Compute RSI, Bollinger bands, volatility and z-score for shipped revenue per business day and return flag."""
    revenue = compute_daily_totals(
        read_table(spark, folder, "lineitem"),
        "l_returnflag",
        "l_shipdate",
        "l_extendedprice",
    )
    revenue_with_bands = indicators.bollinger_bands(indicators.rsi(revenue)).drop(
        "bb_width"
    )
    return indicators.zscores(
        indicators.volatility(revenue_with_bands, [21]), [21]
    ).rows.withColumnRenamed("x", "revenue")


def _read_quote_series(spark: SparkSession, folder: str) -> SeriesFrame:
    return build_quote_series(read_table(spark, folder, "quotes"))
