"""Tests that LOWESS handles tight clusters with at most logarithmic overhead.

A single set of power sums is numerically unstable on such data.
"""

import numpy as np
import pytest

from tests import brute_force
from tidemark.operators import lowess, stretches


def make_clustered_data(
    num_points: int, spread: float
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    x = np.sort(np.arange(num_points) % 2 + spread * rng.normal(size=num_points))
    return x, x + rng.normal(size=num_points)


@pytest.mark.parametrize("spread", [1e-2, 1e-4, 1e-6, 1e-9])
def test_lowess_matches_brute_force_on_tight_clusters(spread):
    x, y = make_clustered_data(500, spread)
    np.testing.assert_allclose(
        lowess.fit_lowess_in_memory(x, y), brute_force.lowess(x, y), rtol=0, atol=1e-8
    )


def test_large_input_uses_few_segments_per_anchor_without_pointwise_fallback(
    monkeypatch,
):
    segment_counts = []
    original_lines = stretches._lines

    def lines_spy(anchors, bandwidths, anchor_indices, summaries):
        segment_counts.extend(np.bincount(anchor_indices))
        return original_lines(anchors, bandwidths, anchor_indices, summaries)

    monkeypatch.setattr(stretches, "_lines", lines_spy)
    monkeypatch.setattr(
        lowess,
        "lines_from_points",
        lambda *_: pytest.fail("An anchor was weighed point by point."),
    )
    assert np.isfinite(
        lowess.fit_lowess_in_memory(*make_clustered_data(8_000, 1e-5))
    ).all()
    assert 0 < max(segment_counts) < 100
