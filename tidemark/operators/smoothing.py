"""Exponential moving averages (EMAs) and MACD.

Each EMA value depends on the previous one, which window functions cannot express, so the recurrence
runs in NumPy on each block. A block updates the EMAs linearly, so its state transition fits in a few
numbers. Chaining the transitions gives every block of a long series its exact initial state.
"""

from collections.abc import Iterator
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import batches
from tidemark.operators.blocks import BLOCK_COL
from tidemark.operators.reshaping import double_columns_ddl
from tidemark.operators.series import SeriesFrame
from tidemark.session import get_parallelism

IDLE_ROWS_COL = "idle_rows"
INITIAL_STATE_COL = "_start"
TRANSITION_SCHEMA = (
    "lead_rows bigint, first_value double, ending array<double>, response array<double>"
)


class EmaSpans(NamedTuple):
    """The spans, in rows, of the fast EMA, slow EMA and signal line."""

    fast: int = 12
    slow: int = 26
    signal: int = 9

    @property
    def state(self) -> list[str]:
        """The state columns needed to resume the EMAs from a row."""
        return [f"ema_{self.fast}", f"ema_{self.slow}", "macd_signal", IDLE_ROWS_COL]


class Averages(NamedTuple):
    """The EMAs and the number of rows since the last observation, as scalars for one row or arrays for many."""

    fast: np.ndarray | float = np.nan
    slow: np.ndarray | float = np.nan
    signal: np.ndarray | float = np.nan
    idle: np.ndarray | float = 0.0

    def last(self) -> "Averages":
        return Averages(*(column[-1] for column in self))


DEFAULT_SPANS = EmaSpans()
EMPTY_EMA_STATE = Averages()


def macd(
    series: SeriesFrame,
    spans: EmaSpans = DEFAULT_SPANS,
    value: str = "x",
    history: DataFrame | None = None,
) -> SeriesFrame:
    """Add ``ema_<fast>``, ``ema_<slow>``, ``macd``, ``macd_signal`` and ``idle_rows``.

    An EMA starts at the first observation and is carried forward over missing values, though its weight
    keeps decaying. ``history`` holds, per series, the keys and ``spans.state`` of the row that
    precedes the input; series missing from it start with an empty state.
    """
    ema_cols = [*spans.state, "macd"]
    keys = series.keys
    input_cols = series.whole.columns
    schema = batches.build_output_schema(
        series.whole, input_cols, double_columns_ddl(ema_cols)
    )

    def with_ema_columns(table: pa.Table, emas: Averages) -> pa.Table:
        columns = [
            batches.from_vector(column) for column in (*emas, emas.fast - emas.slow)
        ]
        return pa.table(
            [*table.select(input_cols).columns, *columns],
            names=[*input_cols, *ema_cols],
        )

    def compute_series_emas(table: pa.Table) -> pa.Table:
        group_starts = batches.find_group_starts(table, keys)
        states = (
            table[INITIAL_STATE_COL].take(group_starts).to_pylist()
            if INITIAL_STATE_COL in table.column_names
            else [None] * len(group_starts)
        )
        initial_states = np.array(
            [state or EMPTY_EMA_STATE for state in states], dtype=np.float64
        )
        return with_ema_columns(
            table,
            _compute_emas_batched(
                batches.to_vector(table[value]), group_starts, initial_states, spans
            ),
        )

    def compute_block_emas(block: pa.Table, context: pa.Table) -> list[pa.Table]:
        values = batches.to_vector(block[value])[:, None]
        return [
            with_ema_columns(
                block, compute_emas(values, spans, _get_initial_state(context))
            )
        ]

    def compute_transitions(blocks: Iterator[pa.Table]) -> Iterator[pa.Table]:
        for block in blocks:
            transitions = compute_block_transitions(
                batches.to_vector(block[value])[:, None], spans
            )
            yield batches.prepend_group_keys(block, [*keys, BLOCK_COL], transitions)

    def with_history(df: DataFrame) -> DataFrame:
        if history is None:
            return df
        return df.join(
            history.select(*keys, F.array(*spans.state).alias(INITIAL_STATE_COL)),
            keys,
            "left",
        )

    seeded_series = replace(series, whole=with_history(series.whole))
    short_df = seeded_series.map_many(
        lambda tables: map(compute_series_emas, tables), schema
    )
    if series.blocks is None:
        return replace(series, whole=short_df)
    series = series.settled()
    transitions_df = series.select(value).map_split(
        compute_transitions, series.key_schema(f"{BLOCK_COL} int, {TRANSITION_SCHEMA}")
    )
    initial_states_df = chain_block_transitions(
        with_history(transitions_df), keys, spans
    )
    blocks_df = series.map_beside(initial_states_df, compute_block_emas, schema)
    return replace(series, whole=short_df, blocks=blocks_df, stored=False)


def compute_emas(
    values: np.ndarray,
    spans: EmaSpans = DEFAULT_SPANS,
    start: Averages = EMPTY_EMA_STATE,
) -> Averages:
    """Compute the EMAs at each row of ``values``, which has one column per series and NaN for missing values.

    The recurrence tracks each EMA's deviation from the latest observation, so a constant series has a MACD
    of exactly 0 and high price levels cause no loss of precision.
    """
    is_valid = ~np.isnan(values)
    row_idx = np.arange(len(values))[:, None]
    last_valid_idx = np.maximum.accumulate(
        np.where(is_valid, row_idx, -1 - np.int64(start.idle)), axis=0
    )
    level = np.where(
        last_valid_idx >= 0,
        np.take_along_axis(values, np.maximum(last_valid_idx, 0), axis=0),
        start.fast,
    )
    ones_row = np.ones((1, values.shape[1]))
    delta = np.nan_to_num(np.diff(level, axis=0, prepend=ones_row * start.fast))
    idle_rows = (row_idx - last_valid_idx).astype(np.float64)
    elapsed_rows = np.vstack([ones_row * start.idle, idle_rows[:-1]]) + 1

    def compute_deviation(span: int, initial_ema: np.ndarray | float) -> np.ndarray:
        alpha = _span_to_alpha(span)
        decay = (1 - alpha) ** elapsed_rows
        prev_weight = np.where(is_valid, decay / (decay + alpha), 1.0)
        return _solve_linear_recurrence(
            prev_weight, -prev_weight * delta, np.nan_to_num(initial_ema - start.fast)
        )

    fast = compute_deviation(spans.fast, start.fast)
    slow = compute_deviation(spans.slow, start.slow)
    alpha = _span_to_alpha(spans.signal)
    signal = _solve_linear_recurrence(
        np.full(row_idx.shape, 1 - alpha),
        alpha * (fast - slow),
        np.nan_to_num(start.signal),
    )
    return Averages(
        level + fast, level + slow, np.where(np.isnan(level), np.nan, signal), idle_rows
    )


def compute_block_transitions(
    values: np.ndarray, spans: EmaSpans = DEFAULT_SPANS
) -> dict[str, list]:
    """Compute the ``TRANSITION_SCHEMA`` fields for each column of a block."""
    transitions = [_compute_block_transition(column, spans) for column in values.T]
    return {
        name: [transition[name] for transition in transitions]
        for name in transitions[0]
    }


def chain_block_transitions(
    transitions_df: DataFrame, keys: list[str], spans: EmaSpans = DEFAULT_SPANS
) -> DataFrame:
    """Chain transitions to get each block's ``INITIAL_STATE_COL``. The number of blocks per series is bounded."""

    def compute_initial_states(blocks: pa.Table) -> pa.Table:
        blocks = blocks.sort_by(BLOCK_COL)
        states = [_get_initial_state(blocks)]
        for transition in blocks.to_pylist()[:-1]:
            states.append(_apply_block_transition(states[-1], transition, spans))
        return batches.prepend_group_keys(
            blocks,
            keys,
            {
                BLOCK_COL: blocks[BLOCK_COL],
                INITIAL_STATE_COL: batches.from_matrix(np.array(states)),
            },
        )

    schema = batches.build_output_schema(
        transitions_df, keys, f"{BLOCK_COL} int, {INITIAL_STATE_COL} array<double>"
    )
    partitioned_df = transitions_df.repartition(
        get_parallelism(transitions_df.sparkSession), *keys
    )
    return partitioned_df.groupBy(*keys).applyInArrow(compute_initial_states, schema)


def _compute_emas_batched(
    values: np.ndarray,
    group_starts: np.ndarray,
    initial_states: np.ndarray,
    spans: EmaSpans,
) -> Averages:
    """Compute the EMAs of concatenated series, batching those of similar length as the columns of one matrix."""
    lengths = np.diff(group_starts, append=len(values))
    size_buckets = np.ceil(np.log2(lengths))
    result = np.empty((len(Averages._fields), len(values)))
    for bucket in np.unique(size_buckets):
        in_bucket = size_buckets == bucket
        offsets = np.arange(lengths[in_bucket].max())[:, None]
        in_bounds, indices = (
            offsets < lengths[in_bucket],
            group_starts[in_bucket] + offsets,
        )
        emas = compute_emas(
            values.take(indices, mode="clip"),
            spans,
            Averages(*initial_states[in_bucket].T),
        )
        result[:, indices[in_bounds]] = [matrix[in_bounds] for matrix in emas]
    return Averages(*result)


def _span_to_alpha(span: int) -> float:
    return 2 / (span + 1)


def _solve_linear_recurrence(
    coeffs: np.ndarray, terms: np.ndarray, start: np.ndarray | float
) -> np.ndarray:
    """Solve ``y[t] = coeffs[t] * y[t - 1] + terms[t]`` in place by recursive doubling."""
    terms[0] += coeffs[0] * start
    stride = 1
    while coeffs[stride:].any():
        terms[stride:] += coeffs[stride:] * terms[:-stride]
        coeffs[stride:] = coeffs[stride:] * coeffs[:-stride]
        stride *= 2
    return terms


def _get_initial_state(block: pa.Table) -> Averages:
    state = (
        block[INITIAL_STATE_COL][0].as_py()
        if INITIAL_STATE_COL in block.column_names
        else None
    )
    return Averages(*np.array(state, dtype=np.float64)) if state else EMPTY_EMA_STATE


def _compute_block_transition(values: np.ndarray, spans: EmaSpans) -> dict:
    """Compute a block's final state without history, and its linear response to the state at the first observation.

    After a few thousand observations the response underflows a double, so computing it is skipped.
    """
    valid_idx = np.flatnonzero(~np.isnan(values))
    leading_nans = int(valid_idx[0]) if len(valid_idx) else len(values)
    tail = values[leading_nans + 1 :, None]
    if (1 - _span_to_alpha(max(spans))) ** len(valid_idx) == 0:
        response = np.zeros((3, 3))
    elif not len(tail):
        response = np.eye(3)
    else:
        response = np.array(
            compute_emas(np.tile(tail * 0, 3), spans, Averages(*np.eye(3))).last()[:3]
        )
    return {
        "lead_rows": leading_nans,
        "first_value": values[leading_nans] if len(valid_idx) else np.nan,
        "ending": np.ravel(compute_emas(values[:, None], spans).last()),
        "response": response.ravel(),
    }


def _apply_block_transition(
    state: Averages, transition: dict, spans: EmaSpans
) -> Averages:
    macd_line = state.fast - state.slow
    decay = (1 - _span_to_alpha(spans.signal)) ** transition["lead_rows"]
    state = state._replace(
        signal=macd_line + (state.signal - macd_line) * decay,
        idle=state.idle + transition["lead_rows"],
    )
    first_value = transition["first_value"]
    if np.isnan(first_value):
        return state
    first_state = np.ravel(
        compute_emas(np.array([[first_value]]), spans, state).last()[:3]
    )
    correction = np.reshape(transition["response"], (3, 3)) @ (
        first_state - [first_value, first_value, 0.0]
    )
    return Averages(*(transition["ending"][:3] + correction), transition["ending"][3])
