"""Test indicators against hand-computed values and the NumPy helpers against pandas."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark import SeriesSpec, order_series
from tidemark.operators import indicators
from tidemark.operators.filling import fill_gaps, fill_matrix_gaps
from tidemark.operators.frames import plan_frame_decomposition
from tidemark.operators.matrix_indicators import compute_indicator_matrices
from tidemark.operators.smoothing import EmaSpans, compute_emas, macd

RISE_AND_FALL = [1, 2, 3, 4, 4, 3, 2, 1]
prices = st.lists(
    st.none() | st.integers(-500, 500).map(lambda cents: cents / 100),
    min_size=1,
    max_size=150,
)


@pytest.mark.parametrize(
    ("step", "values", "column", "expected"),
    [
        (
            lambda series: indicators.with_rolling_stats(series, [3]),
            [1, 2, 3, 4],
            "roll_std_3",
            [None, None, 1, 1],
        ),
        (
            lambda series: indicators.with_rolling_stats(series, [2]),
            [1, 3, None, 5],
            "roll_mean_2",
            [None, 2, None, None],
        ),
        (
            lambda series: indicators.with_rolling_stats(series, [1]),
            [4, 5],
            "roll_mean_1",
            [4, 5],
        ),
        (indicators.momentum, RISE_AND_FALL, "streak", [1, 2, 2, 2, 3, 4, 4, 4]),
        (indicators.momentum, RISE_AND_FALL, "up_days", [0, 0, 0, 1, 0, 0, 0, 0]),
        (
            indicators.rates_of_change,
            [2, 0, 0, 5, None, 10],
            "return_1",
            [None, -1, None, None, 0, 1],
        ),
        (indicators.differences, [1, -1, 1, 1], "log_diff", [None, None, None, 0]),
        (indicators.rsi, [5] * 14, "rsi_14", [None] * 13 + [0]),
        (indicators.rsi, range(1, 15), "rsi_14", [None] * 13 + [99.999999]),
        (
            lambda series: macd(series, EmaSpans(9)),
            [None, 10, None, 20],
            "ema_9",
            [None, 10, 10, 12.380952],
        ),
        (
            lambda series: fill_gaps(series, ["x"]),
            [None, 2, None, 5, None],
            "x",
            [2, 2, 2, 5, 5],
        ),
        (
            lambda series: fill_gaps(series, ["x"], backward=False),
            [None, 2, None],
            "x",
            [0, 2, 2],
        ),
    ],
)
def test_indicators_match_hand_computed_values(spark, step, values, column, expected):
    assert compute_indicator(spark, step, values, column) == pytest.approx(
        expected, abs=1e-6
    )


def test_constant_window_is_exact_after_extreme_outlier(spark):
    values = [1e15, *[0.1] * 63]
    assert compute_indicator(spark, indicators.zscores, values, "zscore_63d")[-1] == 0.0
    assert (
        compute_indicator(spark, indicators.bollinger_bands, values, "bb_upper")[-1]
        == 0.1
    )
    assert (
        compute_indicator_matrices(np.array(values)[:, None])["zscore_63d"][-1] == 0.0
    )


@given(st.lists(st.integers(2, 2_000), min_size=1, max_size=4))
def test_window_frames_decompose_into_previously_built_frames(sizes):
    built_sizes = {1}
    for size, part_sizes in plan_frame_decomposition(sizes).items():
        assert sum(part_sizes) == size
        assert set(part_sizes) <= built_sizes
        built_sizes.add(size)
    assert set(sizes) <= built_sizes


@settings(deadline=None)
@given(prices)
def test_emas_match_pandas(values):
    x = pd.Series(values, dtype=float)
    emas = compute_emas(x.to_numpy()[:, None])
    fast, slow = (x.ewm(span=span, adjust=False).mean() for span in (12, 26))
    expected = [fast, slow, (fast - slow).ewm(span=9, adjust=False).mean()]
    np.testing.assert_allclose(np.hstack(emas[:3]).T, expected, atol=1e-12)


@settings(deadline=None)
@given(prices, prices)
def test_indicators_have_no_lookahead_bias(history, future):
    before, after = (
        compute_indicator_matrices(np.array(x, dtype=float)[:, None])
        for x in (history, history + future)
    )
    for name, values in before.items():
        prefix = fill_matrix_gaps(after[name])[: len(history)]
        np.testing.assert_array_equal(fill_matrix_gaps(values), prefix, err_msg=name)


def compute_indicator(spark, step, values, column: str) -> list:
    rows = [(t, None if x is None else float(x)) for t, x in enumerate(values)]
    series = order_series(
        spark.createDataFrame(rows, "t int, x double"), SeriesSpec((), ("t",))
    )
    return [row[column] for row in step(series).rows.orderBy("t").collect()]
