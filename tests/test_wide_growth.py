"""Tests for row-wise boosting, which grows the same trees as column-wise boosting while aggregating fewer rows."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tidemark.models import trees, wide_growth
from tidemark.models.binning import NUM_BINS
from tidemark.models.examples import BinnedSample
from tidemark.operators.scaling import ColumnScaler

ROWS, WIDTH = 4_000, 37


@pytest.fixture(scope="module")
def sample(spark):
    """Build a sample of random binned features with a noisy label that depends on three of them."""
    rng = np.random.default_rng(0)
    bins = rng.integers(NUM_BINS, size=(ROWS, WIDTH))
    labels = (
        np.sin(bins[:, 0] / 4)
        + (bins[:, 1] > 28) * bins[:, -1] / 10
        + rng.normal(scale=0.3, size=ROWS)
    )
    days = pd.DataFrame(
        {
            "row_id": range(ROWS),
            "series_id": 1,
            "dates": pd.date_range("2010", periods=ROWS).date,
        }
    )
    df = spark.createDataFrame(days.assign(to_predict=labels, features=bins.tolist()))
    return BinnedSample.stored(df, WIDTH, ROWS, ColumnScaler(0.1, 2.0))


@pytest.fixture(autouse=True)
def all_are_wide(monkeypatch):
    monkeypatch.setattr("tidemark.models.examples.LARGEST_MLLIB_VALUES", 0)
    monkeypatch.setattr("tidemark.models.binning._ROW_BLOCK_VALUES", 300 * WIDTH)
    monkeypatch.setattr(wide_growth, "FEWEST_FEATURES", 0)
    monkeypatch.setattr(wide_growth, "FEWEST_VALUES", 0)
    monkeypatch.setattr(wide_growth, "GATHERED_VALUES", 1_600 * WIDTH)


@pytest.mark.parametrize("count", [0, 700, 3_000])
@pytest.mark.parametrize("width", [1, 64, 301])
def test_histogram_counts_each_row_once_per_feature(count, width):
    rng = np.random.default_rng(0)
    bins = rng.integers(NUM_BINS, size=(2 * count, width), dtype=np.uint8)
    row_indices = np.arange(count) * 2
    increments = 1 + 1j * rng.normal(size=count)
    actual, expected = np.zeros((2, width, NUM_BINS), complex)
    wide_growth.add_rows_to_histogram(actual, bins, row_indices, increments)
    for column in range(width):
        np.add.at(expected[column], bins[row_indices, column], increments)
    np.testing.assert_allclose(actual, expected, atol=1e-10)
