"""Sets of technical indicators that are used together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import indicators
from tidemark.operators.profiling import tail
from tidemark.operators.series import SeriesFrame, build_bounded_series
from tidemark.operators.smoothing import macd

TECHNICAL_INDICATORS = (
    "rsi_14",
    "macd",
    "macd_signal",
    "bb_upper",
    "bb_lower",
    "bb_width",
    "roc_5",
    "roc_21",
)
SCREEN_INDICATORS = (
    "rsi_14",
    "macd",
    "macd_signal",
    "bb_upper",
    "bb_lower",
    "volatility_21d",
    "zscore_21d",
)
_ROWS_PER_MONTH = 21


def with_technical_indicators(series: SeriesFrame, value_col: str = "x") -> SeriesFrame:
    """Return the value column and its ``TECHNICAL_INDICATORS``, which are null during their warm-up periods."""
    with_roc = indicators.rates_of_change(
        series.select(value_col), value=value_col
    ).drop("return_1")
    with_bands = indicators.bollinger_bands(
        indicators.rsi(with_roc, value=value_col), value=value_col
    )
    return macd(with_bands, value=value_col).select(value_col, *TECHNICAL_INDICATORS)


def get_latest_indicators(series: SeriesFrame) -> DataFrame:
    """Return the ``SCREEN_INDICATORS`` and Bollinger ``band_side`` at each series' last non-null ``x``.

    Only the MACD averages and the forward-filled price need the full history. The rolling-window indicators
    are computed on just the last month of rows, which covers their lookback.
    """
    sort_key = F.struct(*series.spec.order)
    series = series.carry_forward({"_known": "x"}).with_totals(
        _last=F.max(F.when(F.isnotnull("x"), sort_key))
    )
    recent_df = tail(
        macd(series.where(sort_key <= F.col("_last")).drop("_last")).rows,
        series.spec,
        _ROWS_PER_MONTH + 1,
    )
    last_month = indicators.volatility(
        build_bounded_series(recent_df, series.spec), [_ROWS_PER_MONTH], "_known"
    )
    last_month = indicators.zscores(
        indicators.bollinger_bands(indicators.rsi(last_month)), [_ROWS_PER_MONTH]
    )
    x = F.col("x")
    upper = F.col("bb_upper")
    lower = F.col("bb_lower")
    side = (
        F.when(x > upper, "above")
        .when(x < lower, "below")
        .when(upper.isNotNull(), "inside")
    )
    latest_df = tail(last_month.rows, series.spec, 1)
    return latest_df.select(
        *series.keys,
        *reversed(series.spec.order),
        x,
        *SCREEN_INDICATORS,
        side.alias("band_side")
    )
