"""Lags, rolling statistics and technical indicators as window expressions.

Every function adds columns to a ``SeriesFrame`` from one value column whose missing values are null.
Offsets are measured in rows rather than elapsed time, and rows with null values still count.
"""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from tidemark.functions.numeric import to_flag
from tidemark.operators.frames import with_rolling_moments, with_rolling_sums
from tidemark.operators.series import SeriesFrame

# Defaults: window sizes in rows, and small constants that guard against division by zero and log(0).
LAGS = (1, 2, 5)
ROLLING_WINDOWS = (3, 5)
CHANGE_PERIODS = (5, 21)
WEEK_MONTH_QUARTER_WINDOWS = (5, 21, 63)
RSI_WINDOW = 14
BOLLINGER_WINDOW = 20
BOLLINGER_NUM_STD = 2
TRADING_DAYS_PER_YEAR = 252
EPSILON = 1e-8
LOG_SHIFT = 1e-6

_LEVEL_COL = "_level"


def lags(
    series: SeriesFrame, steps: Sequence[int] = LAGS, value: str = "x"
) -> SeriesFrame:
    """Add ``lag_k``, the value exactly k rows earlier, for each k in ``steps``."""
    window = series.window
    return series.reaching(value, max(steps)).with_columns(
        {f"lag_{k}": F.lag(value, k).over(window) for k in steps}
    )


def differences(series: SeriesFrame, value: str = "x") -> SeriesFrame:
    """Add ``diff`` and ``log_diff``, the first differences of the value and of its logarithm."""
    x = F.col(value)
    previous = F.lag(value).over(series.window)
    changes = {
        "diff": x - previous,
        "log_diff": F.log(x + LOG_SHIFT) - F.log(previous + LOG_SHIFT),
    }
    return series.reaching(value, 1).with_columns(changes)


def with_rolling_stats(
    series: SeriesFrame, sizes: Sequence[int] = ROLLING_WINDOWS, value: str = "x"
) -> SeriesFrame:
    """Add ``roll_mean_n`` and ``roll_std_n`` over the last n rows. Both require n non-null values."""
    return with_rolling_moments(
        series.reaching(value, max(sizes)), F.col(value), sizes, "roll"
    )


def with_centered_average(
    series: SeriesFrame,
    half_window: int = 130,
    min_periods: int = 183,
    value: str = "x",
) -> SeriesFrame:
    """Add a centred ``moving_average`` over ``half_window`` rows on each side.

    The average is null when the non-null count, ``n_values``, is below ``min_periods``.
    """
    x = F.coalesce(value, F.lit(0.0))
    is_present = to_flag(F.col(value).isNotNull())
    series = series.reaching(value, half_window, half_window)
    series = with_rolling_sums(
        series, {"_sum_back": x, "_count_back": is_present}, half_window + 1
    )
    series = with_rolling_sums(
        series,
        {"_sum_ahead": x, "_count_ahead": is_present},
        half_window + 1,
        ahead=True,
    )
    count = F.col("_count_back") + F.col("_count_ahead") - is_present
    average = F.try_divide(F.col("_sum_back") + F.col("_sum_ahead") - x, count)
    series = series.with_columns(
        {"n_values": count, "moving_average": F.when(count >= min_periods, average)}
    )
    return series.drop("_sum_back", "_count_back", "_sum_ahead", "_count_ahead")


def rsi(series: SeriesFrame, size: int = RSI_WINDOW, value: str = "x") -> SeriesFrame:
    """Add ``rsi_n`` using simple moving averages of gains and losses. Null changes are treated as zero."""
    change = F.col(value) - F.lag(value).over(series.window)
    series = series.reaching(value, size).with_columns({"_change": change})
    sum_cols = {
        "_gains": F.expr("greatest(_change, 0)"),
        "_losses": F.expr("greatest(-_change, 0)"),
        "_rows": F.lit(1),
    }
    relative_strength = (F.col("_gains") / size) / (F.col("_losses") / size + EPSILON)
    rsi_col = F.when(F.col("_rows") == size, 100 - 100 / (1 + relative_strength))
    return (
        with_rolling_sums(series, sum_cols, size)
        .with_columns({f"rsi_{size}": rsi_col})
        .drop("_change", *sum_cols)
    )


def bollinger_bands(
    series: SeriesFrame,
    size: int = BOLLINGER_WINDOW,
    deviations: float = BOLLINGER_NUM_STD,
    value: str = "x",
) -> SeriesFrame:
    """Add ``bb_upper`` and ``bb_lower`` around the rolling mean, and ``bb_width`` relative to that mean."""
    mean = F.col(f"_band_mean_{size}")
    margin = F.col(f"_band_std_{size}") * deviations
    upper, lower = mean + margin, mean - margin
    bands = {
        "bb_upper": upper,
        "bb_lower": lower,
        "bb_width": F.try_divide(upper - lower, mean + EPSILON),
    }
    series = with_rolling_moments(
        series.reaching(value, size), F.col(value), [size], "_band"
    )
    return series.with_columns(bands).drop(*_moment_names("_band", [size]))


def zscores(
    series: SeriesFrame,
    sizes: Sequence[int] = WEEK_MONTH_QUARTER_WINDOWS,
    value: str = "x",
) -> SeriesFrame:
    """Add ``zscore_nd``, the rolling z-score over the last n rows, for each n in ``sizes``."""
    x = F.col(value)
    scores = {
        f"zscore_{n}d": (x - F.col(f"_z_mean_{n}")) / (F.col(f"_z_std_{n}") + EPSILON)
        for n in sizes
    }
    series = with_rolling_moments(series.reaching(value, max(sizes)), x, sizes, "_z")
    return series.with_columns(scores).drop(*_moment_names("_z", sizes))


def rates_of_change(
    series: SeriesFrame, steps: Sequence[int] = CHANGE_PERIODS, value: str = "x"
) -> SeriesFrame:
    """Add ``return_1`` and the percentage changes ``roc_k``, computed from forward-filled values."""
    window = series.window
    rates = {"return_1": _return(1, window)} | {
        f"roc_{k}": _return(k, window) * 100 for k in steps
    }
    return _with_level(series, value, max(steps)).with_columns(rates).drop(_LEVEL_COL)


def volatility(
    series: SeriesFrame,
    sizes: Sequence[int] = WEEK_MONTH_QUARTER_WINDOWS,
    value: str = "x",
) -> SeriesFrame:
    """Add ``volatility_nd``, the annualised standard deviation of one-row returns, and ratios for adjacent sizes."""
    annualised = {
        n: F.col(f"_return_std_{n}") * math.sqrt(TRADING_DAYS_PER_YEAR) for n in sizes
    }
    columns = {f"volatility_{n}d": annualised[n] for n in sizes}
    columns |= {
        f"vol_ratio_{a}_{b}": annualised[a] / (annualised[b] + EPSILON)
        for a, b in pairwise(sizes)
    }
    series = with_rolling_moments(
        _with_level(series, value, max(sizes)),
        _return(1, series.window),
        sizes,
        "_return",
    )
    return series.with_columns(columns).drop(
        _LEVEL_COL, *_moment_names("_return", sizes)
    )


def momentum(series: SeriesFrame, value: str = "x") -> SeriesFrame:
    """Add ``direction``, ``streak``, and the flags ``up_days`` and ``down_days`` for three consecutive rises or falls.

    ``streak`` is a 1-based ID for each run of equal directions. Each null direction forms its own run.
    """
    window = series.window
    direction = F.col("direction")
    previous = F.lag(direction).over(window)
    direction_sum = direction + previous + F.lag(direction, 2).over(window)
    run_flags = {
        "up_days": to_flag(direction_sum == 3),
        "down_days": to_flag(direction_sum == -3),
    }
    return (
        series.reaching(value, 3)
        .with_columns(
            {
                "direction": F.signum(F.col(value) - F.lag(value).over(window)).cast(
                    "int"
                )
            }
        )
        .with_columns(run_flags | {"_goes_on": to_flag(direction == previous)})
        .running_sum({"streak": "1 - _goes_on"})
        .drop("_goes_on")
    )


def _with_level(series: SeriesFrame, value: str, lookback: int) -> SeriesFrame:
    return series.carry_forward({_LEVEL_COL: value}).reaching(_LEVEL_COL, lookback)


def _return(steps: int, window: WindowSpec) -> Column:
    return F.try_divide(_LEVEL_COL, F.lag(_LEVEL_COL, steps).over(window)) - 1


def _moment_names(prefix: str, sizes: Sequence[int]) -> list[str]:
    return [f"{prefix}_{moment}_{size}" for size in sizes for moment in ("mean", "std")]
