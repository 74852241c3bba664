"""Local lines at the anchors that one set of power sums cannot settle, such as those in tight clusters far apart.

The sorted points are summed in nested stretches, each around its own centre. A stretch serves an anchor if it
lies on one side of it and at least its own width inside the bandwidth, for then its weights vary little and its
sums lose no digits. Other stretches are opened. An anchor needs logarithmically many, whatever the points' shape.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import batches
from tidemark.operators.blocks import join_with_hot_key_broadcast
from tidemark.operators.local_lines import ZERO_TOLERANCE, X_POWERS, XY_POWERS
from tidemark.operators.reshaping import union
from tidemark.session import materialize

# How many stretches make up the next longer one. Across tasks each level costs a join, so there are fewer.
_FAN_IN_TASK = 4
_FAN_ACROSS_TASKS = 32
_ANCHORS_AT_ONCE = 500


class _SegmentBounds[T](NamedTuple):
    """The ends of stretches as seen from their anchors, and the anchors' bandwidths, as arrays or as columns."""

    low: T
    high: T
    bandwidth: T

    def matter(self) -> T:
        return (self.low < self.bandwidth) & (self.high > -self.bandwidth)

    def serve(self) -> T:
        on_right = (self.low >= 0) & (2 * self.high - self.low <= self.bandwidth)
        return on_right | (self.high <= 0) & (
            2 * self.low - self.high >= -self.bandwidth
        )


def lines_in_task(
    anchors: np.ndarray,
    bandwidths: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    trust: np.ndarray,
) -> np.ndarray:
    """The height of each anchor's line through points that are sorted by x; NaN where fewer than two count."""
    levels = [
        _summarise_segments(x, y, trust, size)
        for size in _segment_sizes(len(x), _FAN_IN_TASK)
    ]

    def heights(some: np.ndarray) -> np.ndarray:
        anchor = some
        stretch = np.zeros_like(some)
        served = []
        for summaries in levels:
            anchor = np.repeat(anchor, _FAN_IN_TASK)
            stretch = np.add.outer(
                stretch * _FAN_IN_TASK, np.arange(_FAN_IN_TASK)
            ).ravel()
            anchor = anchor[stretch < len(summaries)]
            stretch = stretch[stretch < len(summaries)]
            ends = _SegmentBounds(
                *(summaries[stretch, :2].T - anchors[anchor]), bandwidths[anchor]
            )
            serving = ends.matter() & ends.serve()
            opened = ends.matter() & ~ends.serve()
            served.append((anchor[serving] - some[0], summaries[stretch[serving]]))
            anchor, stretch = anchor[opened], stretch[opened]
        return _lines(
            anchors[some],
            bandwidths[some],
            *map(np.concatenate, zip(*served, strict=True)),
        )

    portions = np.array_split(
        np.arange(len(anchors)), 1 + len(anchors) // _ANCHORS_AT_ONCE
    )
    return np.concatenate([*map(heights, portions)])


def fit_lines_distributed(
    anchors: DataFrame, points: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """The same heights, as ``_weighed``, for anchors ``x`` with bandwidths ``_h``.

    The stored points have ``x``, ``y``, ``_trust`` and their ``_rank`` by x within their key.
    """
    sizes = _segment_sizes(points.agg(F.max("_rank")).first()[0] + 1, _FAN_ACROSS_TASKS)
    stretch = [*keys, "_size", "_stretch"]
    every_size = F.explode(F.lit(sizes).cast("array<long>")).alias("_size")
    members = points.select(*keys, "x", "y", "_trust", "_rank", every_size)
    members = members.withColumn("_stretch", F.expr("_rank div _size"))
    extents = members.groupBy(*stretch).agg(
        F.min("x").alias("_low"),
        F.max("x").alias("_high"),
        F.expr(
            "least(greatest(try_divide(sum(_trust * x), sum(_trust)), min(x)), max(x))"
        ).alias("_centre"),
    )
    terms = [f"sum(_trust * pow(_z, {k}))" for k in range(X_POWERS)]
    terms += [f"sum(_trust * pow(_z, {k}) * y)" for k in range(XY_POWERS)]
    summary = f"array(min(x), max(x), first(_centre), count_if(_trust > {ZERO_TOLERANCE}), {', '.join(terms)})"
    summaries = materialize(
        join_with_hot_key_broadcast(members, materialize(extents), stretch)
        .withColumn("_z", F.expr("zeroifnull(try_divide(x - _centre, _high - _low))"))
        .groupBy(*stretch)
        .agg(F.expr(summary).alias("_summary"))
    )

    ends = _SegmentBounds(
        F.expr("_summary[0] - x"), F.expr("_summary[1] - x"), F.col("_h")
    )
    inner = F.expr(
        f"explode(sequence(_stretch * {_FAN_ACROSS_TASKS}, (_stretch + 1) * {_FAN_ACROSS_TASKS} - 1))"
    )
    opened = materialize(anchors).withColumn("_stretch", F.lit(0).cast("long"))
    served = []
    for size in sizes:
        visits = opened.select(
            *keys,
            "x",
            "_h",
            F.lit(size).cast("long").alias("_size"),
            inner.alias("_stretch"),
        )
        reached = materialize(
            join_with_hot_key_broadcast(visits, summaries, stretch).where(ends.matter())
        )
        opened = reached.where(~ends.serve())
        served = [*served, reached.where(ends.serve())]
    gathered = (
        union(served)
        .groupBy(*keys, "x", "_h")
        .agg(F.collect_list("_summary").alias("_summaries"))
    )
    height = F.arrow_udf(_fit_lines_from_summaries, "double")("x", "_h", "_summaries")
    return gathered.select(*keys, "x", height.alias("_weighed"))


def _segment_sizes(points: int, fan: int) -> list[int]:
    """The number of points in a stretch at each level, down to single points."""
    sizes = [1]
    while sizes[0] * fan < points:
        sizes.insert(0, sizes[0] * fan)
    return sizes


def _summarise_segments(
    x: np.ndarray, y: np.ndarray, trust: np.ndarray, size: int
) -> np.ndarray:
    """Per stretch: its ends, centre and trusted points, then its power sums in units of its width."""
    firsts = np.arange(0, len(x), size)
    own = np.arange(len(x)) // size
    low = x[firsts]
    high = np.maximum.reduceat(x, firsts)
    with np.errstate(all="ignore"):
        centre = np.fmin(
            np.fmax(
                np.add.reduceat(trust * x, firsts) / np.add.reduceat(trust, firsts), low
            ),
            high,
        )
        offsets = np.nan_to_num((x - centre[own]) / (high - low)[own])
        powers = np.vander(offsets, X_POWERS, increasing=True) * trust[:, None]
    terms = np.column_stack(
        [trust > ZERO_TOLERANCE, powers, powers[:, :XY_POWERS] * y[:, None]]
    )
    return np.column_stack([low, high, centre, np.add.reduceat(terms, firsts)])


def _fit_lines_from_summaries(
    anchors: pa.Array, bandwidths: pa.Array, summaries: pa.Array
) -> pa.Array:
    owner = pc.list_parent_indices(summaries).to_numpy()
    summaries = batches.to_matrix(pc.list_flatten(summaries))
    return batches.from_vector(
        _lines(
            batches.to_vector(anchors), batches.to_vector(bandwidths), owner, summaries
        )
    )


def _lines(
    anchors: np.ndarray,
    bandwidths: np.ndarray,
    owner: np.ndarray,
    summaries: np.ndarray,
) -> np.ndarray:
    """Weigh each stretch for the anchor that is its ``owner``, and pool each anchor's stretches into its line."""
    (low, high, centre, trusted), of_x, of_xy = np.split(summaries.T, [4, 4 + X_POWERS])
    offset = centre - anchors[owner]
    bandwidth = bandwidths[owner]
    side = np.where(low >= anchors[owner], 1, -1)
    units = np.vander((high - low) / bandwidth, X_POWERS, increasing=True).T
    distance = np.abs(offset) / bandwidth
    # One minus the cubed distance, as a polynomial in a point's own offset from the centre. The weight is its cube.
    closeness = 1 - distance**3, -3 * side * distance**2, -3 * distance, -side

    def weighed(sums: np.ndarray) -> np.ndarray:
        for _ in range(3):
            sums = sum(
                factor * sums[power : len(sums) - 3 + power]
                for power, factor in enumerate(closeness)
            )
        return sums

    def total(values: np.ndarray) -> np.ndarray:
        return np.bincount(owner, values, len(anchors))

    (weight, first, second), (level, product) = weighed(of_x * units), weighed(
        of_xy * units[:XY_POWERS]
    )
    first = first * bandwidth
    second = second * bandwidth**2
    product = product * bandwidth
    with np.errstate(all="ignore"):
        mean_x = total(weight * offset + first) / total(weight)
        mean_y = total(level) / total(weight)
        shift = offset - mean_x[owner]
        variance = total(second + shift * (2 * first + shift * weight)) / total(weight)
        covariance = total(
            product - mean_y[owner] * first + shift * (level - mean_y[owner] * weight)
        ) / total(weight)
        heights = mean_y - mean_x * covariance / np.maximum(variance, ZERO_TOLERANCE)
    return np.where(
        total(trusted * (weight > ZERO_TOLERANCE * trusted)) >= 2, heights, np.nan
    )
