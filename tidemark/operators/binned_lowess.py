"""Approximate LOWESS curves of a value against its lags, with a per-row cost independent of series length.

All pairs are used. They are aggregated into centroids on a grid of the lagged level and the delta from it,
which keeps outliers in separate cells, and the robust fit runs on that bounded grid.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import batches
from tidemark.operators.dependence import MAX_LAG
from tidemark.operators.local_lines import (
    MIN_POINTS,
    ZERO_TOLERANCE,
    ROBUSTNESS_ITERATIONS,
    lines_from_points,
    neighbour_count,
    compute_robustness_weights,
)
from tidemark.operators.series import SeriesFrame, SeriesSpec, build_bounded_series

# Bins per unit of asinh, which is linear near 0 and logarithmic in the tails. Levels are scaled by the series'
# central range and deltas by a small fraction of it. Anything beyond _MAX_DELTA_OCTAVES is clamped to the outermost bin.
_LEVEL_BINS = 48
_DELTA_BINS = 6
_DELTA_UNIT = 1 / 512
_MAX_DELTA_OCTAVES = 12
_CELLS_PER_LEVEL = 2 * _MAX_DELTA_OCTAVES * _DELTA_BINS + 1

_CURVE_SCHEMA = "lag int, point int, x double, n_pairs bigint, smooth double"


def fit_binned_lag_curves(
    series: SeriesFrame, value_col: str = "x", max_lag: int = MAX_LAG
) -> DataFrame:
    """Fit a curve per series and ``lag``, giving the ``smooth`` value at points ``x`` that each represent ``n_pairs`` pairs."""
    keys = series.keys
    binned_series = _with_grid_cells(
        series.select(F.col(value_col).alias("y")), max_lag
    )

    def fit_series(series_tables: Iterator[pa.Table]) -> Iterator[pa.Table]:
        for table in series_tables:
            y = batches.to_vector(table["y"])
            for lag, cell_ids in enumerate(batches.to_matrix(table["_cells"]).T, 1):
                if len(pair_indices := np.flatnonzero(~np.isnan(cell_ids))):
                    grid = _compute_centroids(
                        cell_ids[pair_indices],
                        np.ones(len(pair_indices)),
                        y[pair_indices - lag],
                        y[pair_indices],
                    )
                    yield batches.prepend_group_keys(table, keys, _fit_grid(lag, *grid))

    def fit_grids(grids: Iterator[pa.Table]) -> Iterator[pa.Table]:
        for grid in grids:
            columns = (
                batches.to_vector(grid[name]) for name in ("cell", "n_pairs", "x", "y")
            )
            yield batches.prepend_group_keys(
                grid, keys, _fit_grid(grid["lag"][0].as_py(), *columns)
            )

    curves_df = binned_series.select("y", "_cells").map_whole(
        fit_series, series.key_schema(_CURVE_SCHEMA)
    )
    if series.blocks is None:
        return curves_df
    centroids_df = (
        binned_series.split.selectExpr(
            *keys, "y", "_earlier", "posexplode(_cells) AS (step, cell)"
        )
        .where("cell IS NOT NULL")
        .groupBy(*keys, F.expr("step + 1 AS lag"), "cell")
        .agg(
            F.expr("count(*) AS n_pairs"),
            F.expr("avg(_earlier[step]) AS x"),
            F.expr("avg(y) AS y"),
        )
    )
    grids = build_bounded_series(centroids_df, SeriesSpec((*keys, "lag"), ("cell",)))
    return curves_df.unionByName(
        grids.map_whole(fit_grids, series.key_schema(_CURVE_SCHEMA))
    )


def _with_grid_cells(series: SeriesFrame, max_lag: int) -> SeriesFrame:
    """Add each row's lagged values as ``_earlier`` and the grid cell of each (lagged, current) pair as ``_cells``."""

    def build_bin_sql(value_sql: str, bins_per_unit: int) -> str:
        return f"int(rint((sign({value_sql}) * least(asinh(abs({value_sql})), {_MAX_DELTA_OCTAVES}) + {_MAX_DELTA_OCTAVES}) * {bins_per_unit}))"

    def build_cell_sql(x: str) -> str:
        level_sql = build_bin_sql(f"({x} - _centre) / _unit", _LEVEL_BINS)
        return f"{level_sql} * {_CELLS_PER_LEVEL} + {build_bin_sql(f'(y - {x}) / (_unit * {_DELTA_UNIT})', _DELTA_BINS)}"

    scale_sql = "coalesce(nullif(_marks[3] - _marks[1], 0), nullif(_marks[4] - _marks[0], 0), 1)"
    return (
        series.with_totals(
            _marks=F.percentile_approx("y", [0.0, 0.05, 0.5, 0.95, 1.0], 1_000)
        )
        .with_sql({"_centre": "_marks[2]", "_unit": scale_sql})
        .drop("_marks")
        .reaching("y", max_lag)
        .with_columns(
            {
                "_earlier": F.array(
                    *[
                        F.lag("y", lag_index + 1).over(series.window)
                        for lag_index in range(max_lag)
                    ]
                )
            }
        )
        .with_columns(
            {
                "_cells": F.array(
                    *[
                        F.expr(build_cell_sql(f"_earlier[{lag_index}]"))
                        for lag_index in range(max_lag)
                    ]
                )
            }
        )
    )


def _fit_grid(
    lag: int, cell_ids: np.ndarray, counts: np.ndarray, x: np.ndarray, y: np.ndarray
) -> dict:
    level_bins = cell_ids // _CELLS_PER_LEVEL
    _, level_counts, anchors, mean_y = _compute_centroids(level_bins, counts, x, y)
    smoothed = np.full(len(anchors), np.nan)
    robustness_weights = np.ones(len(counts))
    if level_counts.sum() >= MIN_POINTS:
        bandwidths = _weighted_value_at_rank(
            np.abs(anchors - anchors[:, None]),
            level_counts,
            neighbour_count(int(level_counts.sum())),
        )
        for _ in range(1 + ROBUSTNESS_ITERATIONS):
            _, weights, *weighted_centroids = _compute_centroids(
                level_bins, counts * robustness_weights, x, y
            )
            fitted = lines_from_points(
                anchors, bandwidths, *weighted_centroids, weights
            )
            smoothed = np.where(np.isnan(fitted), mean_y, fitted)
            residuals = np.abs(y - np.interp(x, anchors, smoothed))
            if (
                median := _weighted_value_at_rank(
                    residuals[None], counts, counts.sum() / 2
                )[0]
            ) < ZERO_TOLERANCE:
                break
            robustness_weights = compute_robustness_weights(residuals, median)
    return {
        "lag": np.full(len(anchors), lag, dtype=np.int32),
        "point": np.arange(len(anchors), dtype=np.int32),
        "x": anchors,
        "n_pairs": level_counts.astype(np.int64),
        "smooth": batches.from_vector(smoothed),
    }


def _compute_centroids(
    group_ids: np.ndarray, weights: np.ndarray, x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each group's ID, total weight and weighted means of ``x`` and ``y``."""
    unique_ids, inverse = np.unique(group_ids, return_inverse=True)
    total_weights = np.bincount(inverse, weights)
    divisors = np.where(total_weights > 0, total_weights, 1.0)
    return (
        unique_ids,
        total_weights,
        np.bincount(inverse, weights * x) / divisors,
        np.bincount(inverse, weights * y) / divisors,
    )


def _weighted_value_at_rank(
    values: np.ndarray, counts: np.ndarray, rank: float
) -> np.ndarray:
    """Return each row's value at the 1-based ``rank``, using ``counts`` as per-column frequency weights."""
    sort_indices = np.argsort(values, axis=1)
    rank_positions = (np.cumsum(counts[sort_indices], axis=1) >= rank).argmax(axis=1)
    row_indices = np.arange(len(values))
    return values[row_indices, sort_indices[row_indices, rank_positions]]
