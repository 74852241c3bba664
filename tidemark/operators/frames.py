"""Rolling sums and moments over fixed-size window frames.

Spark recomputes a sliding frame for every row, so a 63-row frame costs 63 updates per row. This module
builds long frames by merging subframes already computed on earlier rows: 63 rows are three frames of
21, and 21 rows are four frames of 5 plus one row. Values are never subtracted from a running total,
so an outlier cannot affect the precision of frames that no longer contain it.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.series import SeriesFrame

_MAX_SUBFRAMES = 5

# A merge function takes a DataFrame of adjacent subframes and a mapping of column name to subframe
# length, and adds the combined frame as ``_merged``.
MergeFn = Callable[[DataFrame, dict[str, int]], DataFrame]


def with_rolling_moments(
    series: SeriesFrame, value: Column, sizes: Sequence[int], prefix: str
) -> SeriesFrame:
    """Add ``<prefix>_mean_n`` and ``<prefix>_std_n`` over the last n rows, for each n in ``sizes``.

    Both are null unless all n rows exist and are non-null. The sample standard deviation of constant
    values is exactly 0. The series must already include enough lookback rows.
    """
    high, low = veltkamp_split(F.col("_value"))
    single_row_frame = F.struct(
        high.alias("high"), low.alias("low"), F.lit(0.0).alias("squares")
    )
    output_cols = {}
    for size in sizes:
        output_cols[f"{prefix}_mean_{size}"] = F.expr(
            f"_frame_{size}.high / {size} + _frame_{size}.low / {size}"
        )
        output_cols[f"{prefix}_std_{size}"] = F.expr(
            f"sqrt(try_divide(_frame_{size}.squares, {size - 1}))"
        )
    return _with_frames(
        series.with_columns({"_value": value}),
        single_row_frame,
        sizes,
        _merge_moments,
        output_cols,
    ).drop("_value")


def with_rolling_sums(
    series: SeriesFrame, values: dict[str, Column], size: int, ahead: bool = False
) -> SeriesFrame:
    """Add sums of non-null values over the last ``size`` rows (the next if ``ahead``), including the current row.

    Frames are truncated at series boundaries. The series must already include enough lookback or lookahead rows.
    """

    def merge_sums(rows: DataFrame, pieces: dict[str, int]) -> DataFrame:
        sums = [
            " + ".join(f"coalesce({subframe}.{name}, 0)" for subframe in pieces)
            + f" AS {name}"
            for name in values
        ]
        return rows.selectExpr("*", f"struct({', '.join(sums)}) AS _merged")

    single_row_frame = F.struct(*[value.alias(name) for name, value in values.items()])
    output_cols = {name: F.expr(f"_frame_{size}.{name}") for name in values}
    return _with_frames(
        series, single_row_frame, [size], merge_sums, output_cols, ahead
    )


def veltkamp_split[T](value: T) -> tuple[T, T]:
    """Split a floating-point column or array into high-order and low-order parts (Veltkamp splitting).

    Each part has enough spare bits to be summed exactly, so the mean of constant values is exact and
    values that cancel have a mean of exactly 0. This matters wherever a mean is used as a divisor.
    """
    scaled = value * (2.0**27 + 1)
    high = scaled - (scaled - value)
    return high, value - high


def plan_frame_decomposition(sizes: Sequence[int]) -> dict[int, list[int]]:
    """Map each frame size to build to its subframe lengths, in dependency order."""
    plan: dict[int, list[int]] = {}

    def decompose(size: int) -> list[int]:
        lengths = []
        for length in sorted({1, *plan}, reverse=True):
            count, size = divmod(size, length)
            lengths += [length] * count
        return lengths

    def add_to_plan(size: int) -> None:
        if size > 1 and size not in plan:
            if len(decompose(size)) > _MAX_SUBFRAMES:
                add_to_plan(size // (_MAX_SUBFRAMES - 1))
            plan[size] = decompose(size)

    for size in sorted(sizes):
        add_to_plan(size)
    return plan


def _merge_moments(rows: DataFrame, pieces: dict[str, int]) -> DataFrame:
    """Merge subframe sums and centred sums of squares, including within- and between-subframe terms."""
    size = sum(pieces.values())
    sums = [
        " + ".join(f"{subframe}.{part}" for subframe in pieces) + f" AS _{part}"
        for part in ("high", "low")
    ]
    sum_squares = " + ".join(
        f"{subframe}.squares + {n} * pow(({subframe}.high / {n} - _high / {size}) + ({subframe}.low / {n} - _low / {size}), 2)"
        for subframe, n in pieces.items()
    )
    merged = f"struct(_high AS high, _low AS low, {sum_squares} AS squares) AS _merged"
    return rows.selectExpr("*", *sums).selectExpr("* EXCEPT (_high, _low)", merged)


def _with_frames(
    series: SeriesFrame,
    single_row_frame: Column,
    sizes: Sequence[int],
    merge_fn: MergeFn,
    output_cols: dict[str, Column],
    ahead: bool = False,
) -> SeriesFrame:
    plan = plan_frame_decomposition(sizes)
    shift_fn = "lead" if ahead else "lag"

    def build_subframe_expr(length: int, offset: int) -> str:
        frame = (
            f"{shift_fn}(_frame_{length}, {offset}) OVER ({series.window_sql})"
            if offset
            else f"_frame_{length}"
        )
        return f"{frame} AS _piece_{offset}"

    def add_frames(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("_frame_1", single_row_frame)
        for size, lengths in plan.items():
            offsets = list(accumulate(lengths[:-1], initial=0))
            pieces = {
                f"_piece_{offset}": length
                for offset, length in zip(offsets, lengths, strict=True)
            }
            merged = merge_fn(
                rows.selectExpr("*", *map(build_subframe_expr, lengths, offsets)),
                pieces,
            )
            rows = merged.selectExpr(
                f"* EXCEPT (_merged, {', '.join(pieces)})", f"_merged AS _frame_{size}"
            )
        return rows.withColumns(output_cols).drop(
            *[f"_frame_{size}" for size in (1, *plan)]
        )

    return series.transform(add_frames)
