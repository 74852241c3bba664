"""The standard indicators for many columns of one block of rows at once.

The feature table derives 28 values from every cell of a wide row. Windows would first turn each row
into one row per cell and then pay for about ninety window functions on each. The same values come
many times faster from shifted slices of one matrix. The tests hold this module and ``indicators`` to
the same SQL.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np

from tidemark.operators.filling import forward_fill_matrix
from tidemark.operators.frames import plan_frame_decomposition, veltkamp_split
from tidemark.operators.indicators import (
    BOLLINGER_NUM_STD,
    BOLLINGER_WINDOW,
    CHANGE_PERIODS,
    EPSILON,
    LAGS,
    LOG_SHIFT,
    ROLLING_WINDOWS,
    RSI_WINDOW,
    TRADING_DAYS_PER_YEAR,
    WEEK_MONTH_QUARTER_WINDOWS,
)
from tidemark.operators.screening import TECHNICAL_INDICATORS
from tidemark.operators.smoothing import EMPTY_EMA_STATE, Averages, compute_emas


@dataclass(frozen=True)
class LookBacks:
    """The lags, and the frames of the rolling statistics, volatilities and z-scores, in rows."""

    lags: Sequence[int] = LAGS
    rolling: Sequence[int] = ROLLING_WINDOWS
    volatility: Sequence[int] = WEEK_MONTH_QUARTER_WINDOWS
    zscore: Sequence[int] = WEEK_MONTH_QUARTER_WINDOWS

    def __post_init__(self) -> None:
        for name, sizes in vars(self).items():
            object.__setattr__(self, name, tuple(dict.fromkeys(sizes)))
        if (
            min(self.lags, default=1) < 1
            or min([*self.rolling, *self.volatility, *self.zscore], default=2) < 2
        ):
            raise ValueError("A lag must be at least 1 row, and a frame at least 2.")

    @property
    def families(self) -> tuple[Sequence[str], ...]:
        """The value ``x`` and the indicators of one base column, by family, in column order."""
        ratios = [
            f"vol_ratio_{short}_{long}" for short, long in pairwise(self.volatility)
        ]
        return (
            ["x"],
            TECHNICAL_INDICATORS,
            [*(f"volatility_{n}d" for n in self.volatility), *ratios],
            [
                *(f"zscore_{n}d" for n in self.zscore),
                "direction",
                "streak",
                "up_days",
                "down_days",
            ],
            ["log_diff"],
            [f"lag_{k}" for k in self.lags],
            [
                f"roll_{statistic}_{n}"
                for n in self.rolling
                for statistic in ("mean", "std")
            ],
        )

    @property
    def measures(self) -> tuple[str, ...]:
        return tuple(name for family in self.families for name in family)

    @property
    def reach(self) -> int:
        """How many rows back the furthest frame looks."""
        return max(
            *self.lags,
            *self.rolling,
            *self.volatility,
            *self.zscore,
            *CHANGE_PERIODS,
            BOLLINGER_WINDOW,
            RSI_WINDOW,
        )


DEFAULT_LOOKBACKS = LookBacks()
MEASURES = DEFAULT_LOOKBACKS.measures


def compute_indicator_matrices(
    x: np.ndarray,
    look_backs: LookBacks = DEFAULT_LOOKBACKS,
    borrowed: int = 0,
    last_value: np.ndarray | float = np.nan,
    start: Averages = EMPTY_EMA_STATE,
) -> dict[str, np.ndarray]:
    """The measures of ``x`` by name. Rows are time steps, and any non-finite cell means missing.

    A block begins with ``borrowed`` rows, which are left out of the result. It also passes each column's
    ``last_value`` before those rows, and the averages from which its own rows ``start``.
    """
    with np.errstate(all="ignore"):
        level = forward_fill_matrix(x, last_value)
        change = x - _earlier(x, 1)
        mean, deviation = _moments(
            x, (*look_backs.rolling, BOLLINGER_WINDOW, *look_backs.zscore)
        )
        _, swing = _moments(level / _earlier(level, 1) - 1, look_backs.volatility)
        annual = {
            n: swing[n] * np.sqrt(TRADING_DAYS_PER_YEAR) for n in look_backs.volatility
        }
        gain, loss = (_mean(np.fmax(move, 0), RSI_WINDOW) for move in (change, -change))
        centre = sum(_mean(half, BOLLINGER_WINDOW) for half in veltkamp_split(x))
        upper, lower = (
            centre + side * BOLLINGER_NUM_STD * deviation[BOLLINGER_WINDOW]
            for side in (1, -1)
        )
        logarithm = np.log(x + LOG_SHIFT)
        direction = np.sign(change)
        last_three = direction + _earlier(direction, 1) + _earlier(direction, 2)
        framed = {
            "x": x,
            f"rsi_{RSI_WINDOW}": 100 - 100 / (1 + gain / (loss + EPSILON)),
            "bb_upper": upper,
            "bb_lower": lower,
            "bb_width": (upper - lower) / (centre + EPSILON),
            **{
                f"roc_{k}": (level / _earlier(level, k) - 1) * 100
                for k in CHANGE_PERIODS
            },
            **{f"volatility_{n}d": annual[n] for n in annual},
            **{
                f"vol_ratio_{a}_{b}": annual[a] / (annual[b] + EPSILON)
                for a, b in pairwise(annual)
            },
            **{
                f"zscore_{n}d": (x - mean[n]) / (deviation[n] + EPSILON)
                for n in look_backs.zscore
            },
            "direction": direction,
            "up_days": last_three == 3,
            "down_days": last_three == -3,
            "log_diff": logarithm - _earlier(logarithm, 1),
            **{f"lag_{k}": _earlier(x, k) for k in look_backs.lags},
            **{f"roll_mean_{n}": mean[n] for n in look_backs.rolling},
            **{f"roll_std_{n}": deviation[n] for n in look_backs.rolling},
        }
    averages = compute_emas(x[borrowed:], start=start)
    return {name: values[borrowed:] for name, values in framed.items()} | {
        "macd": averages.fast - averages.slow,
        "macd_signal": averages.signal,
        "streak": np.cumsum((direction != _earlier(direction, 1))[borrowed:], axis=0),
    }


def _earlier(values: np.ndarray, steps: int) -> np.ndarray:
    return _left_pad_with_nan(len(values), values[:-steps])


def _left_pad_with_nan(length: int, tail: np.ndarray) -> np.ndarray:
    return np.concatenate([np.full((length - len(tail), tail.shape[1]), np.nan), tail])


def _mean(values: np.ndarray, size: int) -> np.ndarray:
    sums = {1: values}
    for frame, pieces in _pieces(len(values), (size,)):
        sums[frame] = sum(sums[n][rows] for n, rows in pieces)
    return _left_pad_with_nan(len(values), sums[size] / size)


def _moments(values: np.ndarray, sizes: Sequence[int]) -> tuple[dict, dict]:
    """Trailing means and sample deviations by frame size, merged from shorter frames as in ``frames``."""
    means, squares = {1: values}, {1: values * 0}
    for size, pieces in _pieces(len(values), sizes):
        first, *others = (means[n][rows] for n, rows in pieces)
        means[size] = (
            first
            + sum(
                n * (mean - first)
                for (n, _), mean in zip(pieces[1:], others, strict=True)
            )
            / size
        )
        squares[size] = sum(
            squares[n][rows] + n * (means[n][rows] - means[size]) ** 2
            for n, rows in pieces
        )
    return (
        {n: _left_pad_with_nan(len(values), means[n]) for n in sizes},
        {
            n: _left_pad_with_nan(len(values), np.sqrt(squares[n] / (n - 1)))
            for n in sizes
        },
    )


def _pieces(
    rows: int, sizes: Sequence[int]
) -> Iterator[tuple[int, list[tuple[int, slice]]]]:
    """Each frame size to build, with the shorter sizes and the slices of their full frames that form it."""
    for size, lengths in plan_frame_decomposition(sizes).items():
        count = max(rows - size + 1, 0)
        yield size, [
            (n, slice(end - n, end - n + count))
            for n, end in zip(lengths, accumulate(lengths), strict=True)
        ]
