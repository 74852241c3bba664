"""Locally weighted linear regression routines shared by exact and approximate LOWESS."""

from math import comb

import numpy as np

# Each local fit uses the nearest two thirds of the points, with three robustness iterations. Residuals
# of at least six times the median absolute residual get zero weight.
NEIGHBOUR_FRACTION = (2, 3)
ROBUSTNESS_ITERATIONS = 3
OUTLIER_MEDIAN_MULTIPLIER = 6
MIN_POINTS = 10
ZERO_TOLERANCE = 1e-12

# Tricube weights have degree 9, so a weighted linear fit needs sums of x**0 to x**11 and of y * x**0 to y * x**10.
X_POWERS = 12
XY_POWERS = 11

# Power sums lose too much precision when weighting leaves less than this fraction of the count or sum of squares.
_MIN_SHARE = 1e-5


def neighbour_count(num_points: int) -> int:
    return num_points * NEIGHBOUR_FRACTION[0] // NEIGHBOUR_FRACTION[1]


def compute_robustness_weights(residuals: np.ndarray, median: float) -> np.ndarray:
    return (
        1 - np.minimum(1, residuals / (OUTLIER_MEDIAN_MULTIPLIER * median)) ** 2
    ) ** 2


def lines_from_points(
    anchors: np.ndarray,
    bandwidths: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    trust: np.ndarray,
) -> np.ndarray:
    """Compute the fitted value at each anchor by weighting every point directly.

    ``trust`` holds the robustness weights. The result is NaN where fewer than two points have non-negligible weight.
    """
    offsets = x - anchors[:, None]
    with np.errstate(all="ignore"):
        distances = np.fmin(np.abs(offsets) / bandwidths[:, None], 1.0)
        tricube_base = 1 - distances * distances * distances
        weights = tricube_base * tricube_base * tricube_base * trust
        has_enough_points = np.count_nonzero(weights > ZERO_TOLERANCE, axis=1) >= 2
        weights /= weights.sum(axis=1, keepdims=True)
        mean_offset = np.einsum("ij,ij->i", weights, offsets)
        offsets -= mean_offset[:, None]
        mean_y = weights @ y
        weighted_offsets = weights * offsets
        variance = np.einsum("ij,ij->i", weighted_offsets, offsets)
        covariance = np.einsum("ij,ij->i", weighted_offsets, y - mean_y[:, None])
        return np.where(
            has_enough_points,
            mean_y - mean_offset * covariance / np.maximum(variance, ZERO_TOLERANCE),
            np.nan,
        )


def fit_lines_from_power_sums(
    anchors: np.ndarray,
    bandwidths: np.ndarray,
    left_sums: np.ndarray,
    right_sums: np.ndarray,
) -> np.ndarray:
    """Compute the fitted value at each anchor from the power sums within its bandwidth on each side.

    On either side the tricube weight is a polynomial in x, so the individual points are not needed. The
    result is NaN where the fit is numerically unstable.
    """
    with np.errstate(all="ignore"):
        scaled_anchors = anchors / bandwidths
        shift_powers = np.vander(-scaled_anchors, 10, increasing=True)
        scales = np.vander(1 / bandwidths, X_POWERS, increasing=True)
        moments = np.zeros((5, len(anchors)))
        for sums, side in ((left_sums, -1), (right_sums, 1)):
            polynomial = shift_powers @ _tricube_expansion(side)
            x_sums, xy_sums = (
                sums[:, :X_POWERS] * scales,
                sums[:, X_POWERS:] * scales[:, :XY_POWERS],
            )
            moment_terms = (
                x_sums[:, :10],
                x_sums[:, 1:11],
                x_sums[:, 2:],
                xy_sums[:, :10],
                xy_sums[:, 1:],
            )
            moments += [
                np.einsum("ij,ij->i", polynomial, terms) for terms in moment_terms
            ]
        mean_x, mean_xx, mean_y, mean_xy = moments[1:] / moments[0]
        variance = mean_xx - mean_x * mean_x
        slope = (mean_xy - mean_x * mean_y) / np.maximum(
            variance, ZERO_TOLERANCE / bandwidths**2
        )
        fitted = mean_y + (scaled_anchors - mean_x) * slope
        counts = np.maximum(left_sums[:, 0] + right_sums[:, 0], 1)
        sum_squares = (left_sums[:, 2] + right_sums[:, 2]) * scales[:, 2]
        has_enough_weight = moments[0] > _MIN_SHARE * counts
        has_enough_variance = moments[0] * variance > _MIN_SHARE * np.maximum(
            sum_squares, 1
        )
        return np.where(
            has_enough_weight & has_enough_variance & np.isfinite(fitted),
            fitted,
            np.nan,
        )


def _tricube_expansion(side: int) -> np.ndarray:
    """Return a matrix whose entry (i, j) is the coefficient of ``s**i * p**j`` in ``(1 - (side * (p + s))**3)**3``."""
    coefficients = np.zeros((10, 10))
    for k in range(4):
        for j in range(3 * k + 1):
            coefficients[3 * k - j, j] = comb(3, k) * (-side) ** k * comb(3 * k, j)
    return coefficients
