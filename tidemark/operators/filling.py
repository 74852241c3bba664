"""Fill missing values per series and column: forward fill, then backward fill, then default to 0.

Backward fill exposes later values to earlier rows; disable it wherever that would cause data leakage. Narrow
rows are filled with window functions. Wide rows would need two per column, so they are filled as a matrix.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import quoted
from tidemark.operators import batches
from tidemark.operators.blocks import BLOCK_COL
from tidemark.operators.cleaning import VALUES_COL, build_day_series
from tidemark.operators.reshaping import (
    POSITION_COL,
    collect_by_position,
    melt,
    name_at,
)
from tidemark.operators.series import SeriesFrame

FILL_SOURCES = ("own", "forward", "backward", "zero")

# Maps (block values, each column's last value before the block, its first value in the series) to new columns.
_MatrixStep = Callable[
    [np.ndarray, np.ndarray | float, np.ndarray], dict[str, np.ndarray]
]


def fill_gaps(
    series: SeriesFrame, columns: Sequence[str], backward: bool = True
) -> SeriesFrame:
    """Fill nulls in a few columns. Only leading gaps are backward filled, so no reverse sort is needed."""
    series, sort_key = series.carry_forward({name: name for name in columns}), F.struct(
        *series.spec.order
    )
    if backward:
        first_values = {
            f"_first_{name}": F.min_by(name, F.when(F.isnotnull(name), sort_key))
            for name in columns
        }
        backward_fill_exprs = {
            name: f"coalesce({quoted(name)}, {quoted(f'_first_{name}')})"
            for name in columns
        }
        series = (
            series.with_totals(**first_values)
            .with_sql(backward_fill_exprs)
            .drop(*first_values)
        )
    return series.with_sql({name: f"coalesce({quoted(name)}, 0)" for name in columns})


def fill_array_gaps(series: SeriesFrame, backward: bool = True) -> SeriesFrame:
    """Fill NaNs in the ``VALUES_COL`` array."""

    def fill(
        values: np.ndarray,
        previous_values: np.ndarray | float,
        first_values: np.ndarray,
    ) -> dict[str, np.ndarray]:
        return {
            VALUES_COL: fill_matrix_gaps(
                values,
                np.where(
                    np.isnan(previous_values) & backward, first_values, previous_values
                ),
            )
        }

    return _map_matrices(series, fill, f"{VALUES_COL} array<double>")


def build_filled_day_series(daily_df: DataFrame, columns: Sequence[str]) -> SeriesFrame:
    """Build ordered, deduplicated series of dated rows, with ``columns`` packed into ``VALUES_COL`` and filled."""
    return fill_array_gaps(build_day_series(daily_df, packed=columns))


def fill_with_provenance(
    series: SeriesFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Fill ``VALUES_COL`` and unpivot it to ``feature`` and ``x``, tagging each value with one of ``FILL_SOURCES``."""

    def fill(
        values: np.ndarray,
        previous_values: np.ndarray | float,
        first_values: np.ndarray,
    ) -> dict[str, np.ndarray]:
        forward_filled = forward_fill_matrix(values, previous_values)
        backward_filled = np.where(
            np.isnan(forward_filled), first_values, forward_filled
        )
        source_indices = sum(
            np.isnan(matrix).view(np.int8)
            for matrix in (values, forward_filled, backward_filled)
        )
        return {VALUES_COL: np.nan_to_num(backward_filled), "_sources": source_indices}

    id_cols = [*series.keys, *series.spec.order]
    filled_df = _map_matrices(
        series, fill, f"{VALUES_COL} array<double>, _sources array<tinyint>"
    ).rows
    source = name_at(FILL_SOURCES, F.get("_sources", POSITION_COL)).alias("source")
    return melt(filled_df, [*id_cols, "_sources"], feature_names, VALUES_COL).select(
        *id_cols, "feature", "x", source
    )


def block_fill_values(keys: Sequence[str]) -> tuple[Column, Column]:
    """Return the last value before each block and the series' first, from per-block ``first`` and ``last`` columns."""
    block_window = Window.partitionBy(*keys, POSITION_COL).orderBy(BLOCK_COL)
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.last("last", ignorenulls=True).over(preceding_window), F.first(
        "first", ignorenulls=True
    ).over(full_window)


def fill_matrix_gaps(
    values: np.ndarray, fallback: np.ndarray | float = 0.0
) -> np.ndarray:
    """Forward fill each column. Leading gaps use the column's ``fallback``, or 0 if that is NaN."""
    return forward_fill_matrix(values, np.where(np.isnan(fallback), 0.0, fallback))


def first_finite_values(values: np.ndarray) -> np.ndarray:
    """Return each column's first finite value, or NaN if it has none."""
    if not len(values):
        return np.full(values.shape[1], np.nan)
    first_values = values[
        np.isfinite(values).argmax(axis=0), np.arange(values.shape[1])
    ]
    return np.where(np.isfinite(first_values), first_values, np.nan)


def forward_fill_matrix(
    values: np.ndarray, previous_values: np.ndarray | float
) -> np.ndarray:
    """Forward fill non-finite values in each column, using ``previous_values`` for leading gaps."""
    gap_indices = np.flatnonzero(~np.isfinite(values.T))
    if not len(gap_indices):
        return values
    col_indices = gap_indices // len(values)
    row_indices = gap_indices - col_indices * len(values)
    is_run_start = row_indices == 0
    is_run_start[0] = True
    is_run_start[1:] |= gap_indices[1:] - gap_indices[:-1] > 1
    run_starts = np.flatnonzero(is_run_start)
    padded = np.empty((len(values) + 1, values.shape[1]))
    padded[0], padded[1:] = previous_values, values
    flat_indices = row_indices * values.shape[1] + col_indices
    run_lengths = np.append(run_starts[1:], len(gap_indices)) - run_starts
    padded[1:].put(
        flat_indices, padded.take(flat_indices[run_starts]).repeat(run_lengths)
    )
    return padded[1:]


def _map_matrices(
    series: SeriesFrame, matrix_fn: _MatrixStep, new_columns_ddl: str
) -> SeriesFrame:
    passthrough_cols = [name for name in series.whole.columns if name != VALUES_COL]
    schema = batches.build_output_schema(
        series.whole, passthrough_cols, new_columns_ddl
    )

    def transform_table(
        table: pa.Table, fill_values: pa.Table | None = None
    ) -> pa.Table:
        values = batches.to_matrix(table[VALUES_COL])
        if fill_values is None:
            previous_values, first_values = np.nan, first_finite_values(values)
        else:
            (previous_values,), (first_values,) = batches.to_matrix(
                fill_values["before"]
            ), batches.to_matrix(fill_values["first"])
        results = {
            name: batches.from_matrix(matrix)
            for name, matrix in matrix_fn(values, previous_values, first_values).items()
        }
        return pa.table({name: table[name] for name in passthrough_cols} | results)

    unsplit_df = series.map_whole(
        lambda series_tables: map(transform_table, series_tables), schema
    )
    if series.blocks is None:
        return replace(series, whole=unsplit_df)
    series = series.settled()
    blocks_df = series.map_beside(
        _compute_block_fill_values(series),
        lambda table, fill_values: [transform_table(table, fill_values)],
        schema,
    )
    return replace(series, whole=unsplit_df, blocks=blocks_df, stored=False)


def _compute_block_fill_values(series: SeriesFrame) -> DataFrame:
    """Compute per-block arrays of each column's last value ``before`` the block and ``first`` value in the series."""
    block_keys = [*series.keys, BLOCK_COL]

    def extract_boundary_values(blocks: Iterator[pa.Table]) -> Iterator[pa.Table]:
        for block in blocks:
            values = batches.to_matrix(block[VALUES_COL])
            first_values, last_values = (
                batches.from_vector(first_finite_values(values[::direction]))
                for direction in (1, -1)
            )
            yield batches.prepend_group_keys(
                block,
                block_keys,
                {
                    POSITION_COL: np.arange(len(first_values)),
                    "first": first_values,
                    "last": last_values,
                },
            )

    boundaries_df = series.map_split(
        extract_boundary_values,
        series.key_schema(
            f"{BLOCK_COL} int, {POSITION_COL} bigint, first double, last double"
        ),
    )
    previous_value, first_value = block_fill_values(series.keys)
    grouped_by_block = boundaries_df.withColumns(
        {"before": previous_value, "first": first_value}
    ).groupBy(*block_keys)
    return grouped_by_block.agg(
        *[collect_by_position(name).alias(name) for name in ("before", "first")]
    )
