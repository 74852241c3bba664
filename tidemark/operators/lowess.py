"""Exact robust local regression (Cleveland's LOWESS) without a cross join of the points.

A local linear fit needs only the power sums of x between its anchor and the two ends of its bandwidth,
which come from cumulative sums over the sorted points. Every bandwidth covers the middle point, so
accumulating outward from it keeps outliers beyond the bandwidth from affecting the sums.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import batches
from tidemark.operators.blocks import join_with_hot_key_broadcast
from tidemark.operators.local_lines import (
    MIN_POINTS,
    ZERO_TOLERANCE,
    NEIGHBOUR_FRACTION,
    OUTLIER_MEDIAN_MULTIPLIER,
    ROBUSTNESS_ITERATIONS,
    X_POWERS,
    XY_POWERS,
    lines_from_points,
    fit_lines_from_power_sums,
    neighbour_count,
    compute_robustness_weights,
)
from tidemark.operators.quantiles import describe
from tidemark.operators.reshaping import pack_columns
from tidemark.operators.series import SeriesFrame, SeriesSpec, order_series
from tidemark.operators.stretches import fit_lines_distributed, lines_in_task
from tidemark.session import materialize

# Maximum total anchor-point pairs for which anchors with unstable power sums fall back to direct weighting.
MOST_DIRECT_PAIRS = 50_000


def lowess(points: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Fit LOWESS of ``y`` on ``x`` per key and return it as ``smooth``; null for groups with fewer than ten points."""
    input_cols = [*keys, id_col, "x", "y"]
    spec = SeriesSpec(tuple(keys), ("x", id_col))
    series = order_series(
        materialize(points.select(*input_cols)),
        spec,
        X_POWERS + XY_POWERS,
        balance=False,
    )

    def smooth_groups(groups: Iterator[pa.Table]) -> Iterator[pa.Table]:
        for group in groups:
            smooth = fit_lowess_in_memory(
                batches.to_vector(group["x"]), batches.to_vector(group["y"])
            )
            yield group.select(input_cols).append_column(
                "smooth", batches.from_vector(smooth)
            )

    smoothed = series.map_whole(
        smooth_groups, batches.build_output_schema(points, input_cols, "smooth double")
    )
    if series.blocks is None:
        return smoothed
    return smoothed.unionByName(
        _fit_lowess_distributed(series.long_series()).select(*input_cols, "smooth")
    )


def fit_lowess_in_memory(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return LOWESS fitted values for points that are sorted by x and fit in a single task's memory."""
    if len(x) < MIN_POINTS:
        return np.full(len(x), np.nan)
    anchors, anchor_indices = np.unique(x, return_inverse=True)
    lows = x[: len(x) - neighbour_count(len(x)) + 1]
    highs = x[neighbour_count(len(x)) - 1 :]
    nearest = np.searchsorted((lows + highs) / 2, anchors, side="right")
    bandwidths = np.minimum(
        anchors - np.append(-np.inf, lows)[nearest],
        np.append(highs, np.inf)[nearest] - anchors,
    )
    edges = [np.searchsorted(x, anchors + side * bandwidths) for side in (-1, 0, 1)]
    middle, median_y = len(x) // 2, np.median(y)
    with np.errstate(all="ignore"):
        powers = np.vander(x - x[middle], X_POWERS, increasing=True)
        terms = np.hstack([powers, powers[:, :XY_POWERS] * (y - median_y)[:, None]])

    def fit(robustness_weights: np.ndarray) -> np.ndarray:
        weighted = terms * robustness_weights[:, None]
        left_sums = weighted[:middle][::-1].cumsum(axis=0)
        right_sums = weighted[middle:].cumsum(axis=0)
        cumulative_sums = np.vstack(
            [-left_sums[::-1], np.zeros(terms.shape[1]), right_sums]
        )
        low, at, high = (cumulative_sums[edge] for edge in edges)
        fitted = median_y + fit_lines_from_power_sums(
            anchors - x[middle], bandwidths, at - low, high - at
        )
        unstable = np.flatnonzero(np.isnan(fitted) & (bandwidths > 0))
        fallback_fn = (
            lines_from_points
            if len(unstable) * len(x) <= MOST_DIRECT_PAIRS
            else lines_in_task
        )
        fitted[unstable] = fallback_fn(
            anchors[unstable], bandwidths[unstable], x, y, robustness_weights
        )
        return np.where(np.isnan(fitted[anchor_indices]), y, fitted[anchor_indices])

    smooth = fit(np.ones(len(x)))
    for _ in range(ROBUSTNESS_ITERATIONS):
        residuals = np.abs(y - smooth)
        if (median := np.median(residuals)) < ZERO_TOLERANCE:
            break
        smooth = fit(compute_robustness_weights(residuals, median))
    return smooth


def _fit_lowess_distributed(series: SeriesFrame) -> DataFrame:
    """Run the ``fit_lowess_in_memory`` algorithm with cumulative sums and joins, for series too large for one task."""
    keys = series.keys
    points = materialize(
        _fit_local_lines_distributed(
            materialize(_with_bandwidths(series).withColumn("_trust", F.lit(1.0))), keys
        )
    )
    for _ in range(ROBUSTNESS_ITERATIONS):
        residuals = points.withColumn("_residual", F.abs(F.col("y") - F.col("smooth")))
        medians = describe(residuals, keys, "_residual", {"_median": 0.5}).select(
            *keys, "_median"
        )
        scaled_residual = F.least(
            F.lit(1.0),
            F.try_divide("_residual", OUTLIER_MEDIAN_MULTIPLIER * F.col("_median")),
        )
        # A series with a near-zero median residual keeps its weights, so its fitted values do not change.
        robustness_weight = F.when(
            F.col("_median") >= ZERO_TOLERANCE, (1 - scaled_residual**2) ** 2
        ).otherwise(F.col("_trust"))
        reweighted = join_with_hot_key_broadcast(
            residuals, materialize(medians), keys
        ).withColumn("_trust", robustness_weight)
        points = materialize(
            _fit_local_lines_distributed(
                reweighted.drop("smooth", "_residual", "_median"), keys
            )
        )
    return points.withColumn(
        "smooth", F.when(F.col("_n") >= MIN_POINTS, F.col("smooth"))
    )


def _with_bandwidths(series: SeriesFrame) -> DataFrame:
    """Add ``_rank``, ``_h`` (the bandwidth), ``_z`` (centred x) and ``_level`` (the mean used to centre y).

    A point's nearest neighbours form a contiguous range of the sorted points. Sorting the range midpoints
    together with the points places each point between its two candidate ranges.
    """
    keys = series.keys
    ranked = materialize(
        series.numbered("_rank").with_totals(_n=F.count("*"), _level=F.avg("y")).rows
    )
    last_neighbour_rank = f"_rank + greatest(_n * {NEIGHBOUR_FRACTION[0]} div {NEIGHBOUR_FRACTION[1]}, 1) - 1 AS _rank"
    neighbour_ranges = (
        ranked.selectExpr(*keys, last_neighbour_rank, "x AS _low")
        .join(ranked.selectExpr(*keys, "_rank", "x AS _high"), [*keys, "_rank"])
        .selectExpr("*", "(_low + _high) / 2 AS x", "false AS _is_point")
    )
    points_and_ranges = ranked.withColumn("_is_point", F.lit(True)).unionByName(
        neighbour_ranges, allowMissingColumns=True
    )
    return (
        order_series(
            materialize(points_and_ranges),
            SeriesSpec(tuple(keys), ("x", "_is_point", "_rank")),
        )
        .carry(forward={"_low": "_low"}, backward={"_high": "_high"})
        .with_totals(_middle=F.expr("max(if(_rank = _n div 2, x, NULL))"))
        .rows.where("_is_point")
        .selectExpr(
            *ranked.columns, "least(x - _low, _high - x) AS _h", "x - _middle AS _z"
        )
    )


def _fit_local_lines_distributed(points: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``smooth`` from the cumulative power sums at each point and at both ends of its bandwidth."""
    terms = [f"_trust * pow(_z, {k})" for k in range(X_POWERS)]
    terms += [f"_trust * pow(_z, {k}) * _y" for k in range(XY_POWERS)]
    sum_exprs = {
        f"_total_{index}": f"if(_is_left, -1, 1) * {term}"
        for index, term in enumerate(terms)
    }
    # Explode each point into lower bound, anchor and upper bound rows; only the anchor row has weight.
    edges_df = points.selectExpr("*", "explode(array(-1, 0, 1)) AS _edge").selectExpr(
        *keys,
        "_rank",
        "_edge",
        "_z + _edge * _h AS _z",
        "y - _level AS _y",
        "if(_edge = 0, _trust, 0) AS _trust",
    )
    outward_spec = SeriesSpec((*keys, "_is_left"), ("_distance", "_rank", "_edge"))
    ordered = order_series(
        edges_df.selectExpr("*", "_z < 0 AS _is_left", "abs(_z) AS _distance"),
        outward_spec,
        len(terms),
    )
    edge_by_col = {"_low": -1, "_at": 0, "_high": 1}
    edge_sums = ordered.running_sum(sum_exprs).rows.select(
        *keys, "_rank", "_edge", pack_columns(list(sum_exprs)).alias("_totals")
    )
    pivot_exprs = [
        F.expr(f"first(_totals) FILTER (WHERE _edge = {edge}) AS {name}")
        for name, edge in edge_by_col.items()
    ]
    sums = edge_sums.groupBy(*keys, "_rank").agg(*pivot_exprs)
    fitted_value = F.arrow_udf(_compute_fitted_values, "double")(
        "_z", "_h", *edge_by_col
    ) + F.col("_level")
    fitted = materialize(
        points.join(sums, [*keys, "_rank"]).select(
            *points.columns, fitted_value.alias("_height")
        )
    )
    unstable_anchors = (
        fitted.where("_height IS NULL AND _h > 0")
        .groupBy(*keys, "x")
        .agg(F.min("_h").alias("_h"))
    )
    if unstable_anchors.isEmpty():
        return fitted.select(
            *points.columns, F.coalesce("_height", "y").alias("smooth")
        )
    refitted = fitted.join(
        fit_lines_distributed(unstable_anchors, fitted, keys), [*keys, "x"], "left"
    )
    return refitted.select(
        *points.columns, F.coalesce("_height", "_weighed", "y").alias("smooth")
    )


def _compute_fitted_values(
    anchors: pa.Array, bandwidths: pa.Array, low: pa.Array, at: pa.Array, high: pa.Array
) -> pa.Array:
    low, at, high = map(batches.to_matrix, (low, at, high))
    fitted = fit_lines_from_power_sums(
        batches.to_vector(anchors), batches.to_vector(bandwidths), at - low, high - at
    )
    return batches.from_vector(fitted)
