"""Binned training data for tree learners, cached as blocks of bin indices with one byte per value."""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tidemark.operators import batches

SEED = 42

# Number of quantile bins per feature. Trees split only at bin edges.
NUM_BINS = 32

# The blocks are scanned once per tree level, so cache them uncompressed.
CACHE_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

# Approximate sample size for computing bin edges, as in MLlib. All rows are still binned and used for training.
_EDGE_SAMPLE_ROWS = 10_000
_EDGE_COLUMNS_PER_BATCH = 32
_VALUES_PER_BLOCK = 12_000_000
_MAX_PARTITION_VALUES = 256_000_000

# Row-major blocks are only used for lookups, and load into a task fastest when they fit in the CPU cache.
_ROW_BLOCK_VALUES = 600_000

# With fewer values, task overhead dominates. With fewer rows, a task's histograms are larger than its input.
_MIN_PARTITION_VALUES = 12_000_000
_MIN_PARTITION_ROWS = 8_192

# Cost of computing a row's node and residual, expressed as an equivalent number of histogram updates.
_ROW_OVERHEAD = 30

# (key that seeds row sampling, bin indices of shape (features, rows), labels)
Block = tuple[tuple[int, int], np.ndarray, np.ndarray]


@dataclass(frozen=True)
class BinnedRows:
    """A binned dataset: the ``blocks`` of all examples and the upper bin ``edges`` of each feature.

    If ``by_row`` is set, the blocks are small and each example's bin indices are contiguous in memory.
    """

    blocks: RDD
    edges: np.ndarray
    by_row: bool = False

    @classmethod
    def of(
        cls, examples: DataFrame, count: int, num_features: int, concurrency: int = 1
    ) -> "BinnedRows":
        """Bin and cache ``count`` rows with a ``label`` and a ``features`` vector of size ``num_features``.

        ``concurrency`` is the number of datasets fitted in parallel. Each is partitioned for its share of the cores.
        """
        df = examples.select(vector_values("features").alias("features"), "label")
        edges = _compute_bin_edges(
            df.select("features").sample(min(1.0, _EDGE_SAMPLE_ROWS / count), SEED)
        )
        return cls._of(
            df,
            count,
            edges,
            lambda features: _assign_bins(batches.to_matrix(features), edges),
            concurrency,
        )

    @classmethod
    def of_bins(
        cls,
        df: DataFrame,
        count: int,
        num_features: int,
        concurrency: int = 1,
        by_row: bool = False,
    ) -> "BinnedRows":
        """Like ``of``, but for ``features`` that are already arrays of bin indices."""

        def to_bins(features: pa.Array) -> np.ndarray:
            return (
                features.flatten()
                .to_numpy()
                .reshape(-1, num_features)
                .T.astype(np.uint8, order="F" if by_row else "C")
            )

        return cls._of(
            df,
            count,
            np.tile(np.arange(NUM_BINS) + 0.5, (num_features, 1)),
            to_bins,
            concurrency,
            by_row,
        )

    @classmethod
    def _of(
        cls,
        df: DataFrame,
        count: int,
        edges: np.ndarray,
        to_bins: Callable[[pa.Array], np.ndarray],
        concurrency: int,
        by_row: bool = False,
    ) -> "BinnedRows":
        num_features = len(edges)
        order = "F" if by_row else "C"

        def bin_batches(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            cells, labels = [], []
            for batch in filter(len, record_batches):
                cells.append(to_bins(batch["features"]))
                labels.append(batches.to_vector(batch["label"]).copy())
                if sum(chunk.size for chunk in cells) >= _VALUES_PER_BLOCK:
                    yield _to_record_batch(cells, labels)
                    cells, labels = [], []
            if cells:
                yield _to_record_batch(cells, labels)

        def bin_batches_by_row(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            step = math.ceil(_ROW_BLOCK_VALUES / num_features)
            for chunk in (
                batch.slice(start, step)
                for batch in record_batches
                for start in range(0, len(batch), step)
            ):
                cells = to_bins(chunk["features"])
                labels = batches.to_vector(chunk["label"])
                yield pa.record_batch(
                    {"cells": [cells.tobytes(order)], "labels": [labels.tobytes()]}
                )

        def decode_blocks(partition_id: int, records: Iterable[Row]) -> Iterator[Block]:
            for block_id, (cells, labels) in enumerate(records):
                bins = np.frombuffer(cells, np.uint8).reshape(
                    num_features, -1, order=order
                )
                yield (partition_id, block_id), bins, np.frombuffer(labels)

        num_tasks = choose_task_count(
            count,
            num_features,
            math.ceil(df.sparkSession.sparkContext.defaultParallelism / concurrency),
        )
        records = df.mapInArrow(
            bin_batches_by_row if by_row else bin_batches, "cells binary, labels binary"
        ).rdd
        return cls(
            materialize_blocks(
                records.mapPartitionsWithIndex(decode_blocks).coalesce(num_tasks)
            ),
            edges,
            by_row,
        )


def choose_task_count(count: int, num_features: int, num_cores: int) -> int:
    """Return the number of tasks to split the rows across, kept low because each task sends its own histograms."""
    useful_tasks = min(
        count * (num_features + _ROW_OVERHEAD) / _MIN_PARTITION_VALUES,
        count / _MIN_PARTITION_ROWS,
    )
    parallelism = min(num_cores, math.ceil(useful_tasks))
    return parallelism * math.ceil(
        count * num_features / (parallelism * _MAX_PARTITION_VALUES)
    )


def vector_values(col_name: str) -> Column:
    """Convert a vector column to an array. Dense vectors are unwrapped to avoid an element-wise conversion."""
    vector = F.unwrap_udt(col_name)
    return F.when(vector["indices"].isNull(), vector["values"]).otherwise(
        vector_to_array(col_name)
    )


def materialize_blocks(blocks: RDD) -> RDD:
    """Eagerly cache and return the blocks. They stay cached until unpersisted."""
    blocks.persist(CACHE_STORAGE_LEVEL).count()
    return blocks


def _compute_bin_edges(df: DataFrame) -> np.ndarray:
    def chunk_columns(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, record_batches):
            values = batches.to_matrix(batch["features"])
            for start in range(0, values.shape[1], _EDGE_COLUMNS_PER_BATCH):
                chunk = values[:, start : start + _EDGE_COLUMNS_PER_BATCH]
                yield pa.record_batch(
                    {"first": [start], "rows": [len(chunk)], "cells": [chunk.tobytes()]}
                )

    def compute_edges(chunks: Iterable[Row]) -> list[np.ndarray]:
        values = np.vstack(
            [np.frombuffer(chunk.cells).reshape(chunk.rows, -1) for chunk in chunks]
        )
        return [_compute_column_edges(column) for column in values.T]

    chunks = df.mapInArrow(chunk_columns, "first bigint, rows bigint, cells binary").rdd
    edges_by_start = (
        chunks.groupBy(lambda chunk: chunk.first)
        .mapValues(compute_edges)
        .collectAsMap()
    )
    return np.vstack([edges_by_start[start] for start in sorted(edges_by_start)])


def _compute_column_edges(values: np.ndarray) -> np.ndarray:
    """Return equal-frequency bin edges at midpoints between distinct values, padded with infinity."""
    distinct, counts = np.unique(values, return_counts=True)
    indices = steps = np.arange(NUM_BINS - 1)
    if len(distinct) > NUM_BINS:
        nearest = np.searchsorted(
            (counts.cumsum() - counts / 2)[1:],
            (steps + 1) * len(values) / NUM_BINS,
            "right",
        )
        indices = np.maximum.accumulate(nearest - steps) + steps
    indices = indices[indices < len(distinct) - 1]
    return np.append(
        (distinct[indices] + distinct[indices + 1]) / 2,
        np.full(NUM_BINS - len(indices), np.inf),
    )


def _assign_bins(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    columns = zip(map(np.ascontiguousarray, values.T), edges, strict=True)
    return np.array(
        [
            (col > bounds[:, None]).view(np.uint8).sum(axis=0, dtype=np.uint8)
            for col, bounds in columns
        ]
    )


def _to_record_batch(
    cells: list[np.ndarray], labels: list[np.ndarray]
) -> pa.RecordBatch:
    return pa.record_batch(
        {"cells": [np.hstack(cells).tobytes()], "labels": [np.hstack(labels).tobytes()]}
    )
