"""Helpers for rebatching Arrow data and converting it to and from NumPy arrays inside a task."""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BATCH_BYTES = 2**20
CLUSTER_BYTES = 96 * 2**20


def find_group_starts(
    rows: pa.Table | pa.RecordBatch, keys: Sequence[str]
) -> np.ndarray:
    """Return the start index of each group. ``rows`` must be sorted by ``keys``."""
    key_changed = np.zeros(len(rows) - 1, dtype=bool)
    for key in keys:
        key_changed |= pc.not_equal(rows[key][1:], rows[key][:-1]).to_numpy(
            zero_copy_only=False
        )
    return np.flatnonzero(np.append(True, key_changed))


def groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield one iterator of batch slices per group. The batches must be sorted by ``keys``."""
    slices = (
        batch.slice(start, end - start)
        for batch in filter(len, batches)
        for start, end in pairwise([*find_group_starts(batch, keys), len(batch)])
    )
    for _, group in groupby(
        slices, key=lambda batch_slice: [batch_slice[key][0] for key in keys]
    ):
        yield group


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``keys`` so that each output table holds one or more complete groups."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = find_group_starts(batch, keys)[-1]
        if last_group_start or (
            pending and any(pending[0][key][0] != batch[key][0] for key in keys)
        ):
            yield pa.Table.from_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.Table.from_batches(pending)


def rebatch(tables: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Coalesce small tables and split large ones into batches sized for the JVM."""
    for combined, num_bytes in _coalesce_tables(tables, BATCH_BYTES):
        rows_per_batch = math.ceil(len(combined) / max(1, num_bytes // BATCH_BYTES))
        yield from combined.combine_chunks().to_batches(max_chunksize=rows_per_batch)


def cluster_by_key(tables: Iterable[pa.Table], key: str) -> Iterator[pa.Table]:
    """Cluster rows by key within chunks of about ``CLUSTER_BYTES``, preserving the row order for each key.

    Unlike a sort of the whole partition, this never spills.
    """
    for combined, _ in _coalesce_tables(tables, CLUSTER_BYTES):
        yield combined.take(
            pc.sort_indices(combined[key].combine_chunks().dictionary_encode().indices)
        )


def to_vector(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a numeric column to a float64 array, mapping null to NaN."""
    return column.to_numpy(zero_copy_only=False).astype(np.float64, copy=False)


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array, mapping null to NaN."""
    return to_vector(pc.list_flatten(column)).reshape(len(column), -1)


def from_vector(values: np.ndarray) -> pa.Array:
    """Flatten the values into an Arrow column in row-major order, mapping NaN to null."""
    return pa.array(values.ravel(), from_pandas=True)


def from_matrix(values: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list column with one list per row."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())


def prepend_group_keys(
    group: pa.Table | pa.RecordBatch, keys: Sequence[str], columns: dict
) -> pa.Table:
    """Build a table of the group's keys, repeated on every row, followed by ``columns``."""
    first_row_indices = np.zeros(len(next(iter(columns.values()))), dtype=np.int32)
    return pa.table({key: group[key].take(first_row_indices) for key in keys} | columns)


def build_output_schema(
    rows: DataFrame, passthrough_cols: Sequence[str], extra_cols_ddl: str
) -> StructType:
    """Build a task's output schema from the selected input columns, followed by the columns in a DDL string."""
    return StructType(
        [rows.schema[name] for name in passthrough_cols]
        + StructType.fromDDL(extra_cols_ddl).fields
    )


def _coalesce_tables(
    tables: Iterable[pa.Table], min_bytes: int
) -> Iterator[tuple[pa.Table, int]]:
    """Concatenate consecutive tables, yielding each result and its byte size. Only the last may be under ``min_bytes``."""
    pending, pending_bytes = [], 0
    for table in chain(filter(len, tables), [None]):
        if table is not None:
            pending.append(table)
            pending_bytes += table.nbytes
        if pending and (table is None or pending_bytes >= min_bytes):
            yield pa.concat_tables(pending), pending_bytes
            pending, pending_bytes = [], 0
