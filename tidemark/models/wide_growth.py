"""Boosted tree training for large datasets with thousands of features, where building histograms dominates runtime.

Each level builds histograms only for the smaller siblings, so most rows are skipped. Blocks are therefore row-major,
and a task gathers the rows it needs from all its blocks before building each node's histogram. The root histogram is
built in full only once: later roots are derived from the previous one by subtracting the last tree's predictions.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
from pyspark import RDD

from tidemark.models.binning import NUM_BINS, Block
from tidemark.models.growth import (
    AGGREGATED_LEVELS,
    Crown,
    TreeGrower,
    aggregate_histograms,
)
from tidemark.models.nodes import Routes, TreeParams

# Datasets with fewer features or values use ``TreeGrower`` instead.
FEWEST_FEATURES = 1_000
FEWEST_VALUES = 100_000_000

# A task buffers up to this many values before adding them to the histograms.
GATHERED_VALUES = 96_000_000

# Minimum row count at which it is faster to process two features at once in a joint histogram.
_PAIRED_ROWS = 1_400

# Chunk sizes chosen to fit in the CPU cache.
_COLUMNS_AT_ONCE = 32
_COLUMNS_PER_COPY = 8 * _COLUMNS_AT_ONCE
_ROWS_AT_ONCE = 256


def uses_full_histograms(shape: TreeParams) -> bool:
    """Return whether the histograms cover every row and feature at every level, as ``WideTreeGrower`` requires."""
    return (
        shape.row_share == shape.column_share == 1
        and shape.max_depth <= AGGREGATED_LEVELS
    )


def should_use_row_layout(shape: TreeParams, count: int, num_features: int) -> bool:
    """Return whether to use a row-major layout for the given tree parameters and dataset size."""
    return (
        uses_full_histograms(shape)
        and num_features >= FEWEST_FEATURES
        and count * num_features >= FEWEST_VALUES
    )


class WideTreeGrower:
    """Grows the trees of one boosted model. Trees must be requested in order."""

    def __init__(self) -> None:
        self._root: np.ndarray | None = None
        self._corrections: Routes | None = None

    def next_tree(
        self, grower: TreeGrower, blocks: RDD, number: int, rate: float
    ) -> np.ndarray:
        """Grow the same tree as ``grower`` and subtract its values, scaled by ``rate``, from the next root histogram."""
        tree = Crown(grower, number)
        applied_values = np.zeros(1)
        histograms = (
            _build_frontier_histograms(grower, blocks, tree)
            if self._root is None
            else self._corrected_root(blocks)
        )
        self._root = histograms.copy()
        while True:
            # Provisionally apply the larger child's value to all rows of a node, which needs only the node's histogram.
            node_ids, histograms = tree.add_level(histograms)
            values = _get_larger_child_values(tree.nodes, node_ids)
            self._root.imag -= rate * np.einsum(
                "n,nfb->fb", values - applied_values[node_ids], histograms.real
            )
            applied_values[node_ids] = values
            applied_values = np.append(
                applied_values, values[tree.nodes["left"][node_ids] > 0].repeat(2)
            )
            if not len(tree.counted):
                break
            histograms = _build_frontier_histograms(grower, blocks, tree)
        corrections = tree.nodes.copy()
        corrections["value"] = rate * (applied_values - corrections["value"])
        self._corrections = Routes.of([corrections])
        return tree.nodes

    def _corrected_root(self, blocks: RDD) -> np.ndarray:
        """Correct the root histogram, reading only rows whose leaf value differs from the provisional value."""
        corrections = aggregate_histograms(
            blocks,
            self._root.shape,
            partial(_accumulate_leaf_values, self._corrections),
        )
        return self._root + 1j * corrections.imag


def add_rows_to_histogram(
    histogram: np.ndarray, bins: np.ndarray, rows: np.ndarray, weights: np.ndarray
) -> None:
    """Add the weights of the selected ``rows`` to a histogram in place. ``bins`` has one matrix row per example."""
    num_features = bins.shape[1]
    num_paired = (
        num_features - num_features % _COLUMNS_AT_ONCE
        if len(rows) >= _PAIRED_ROWS
        else 0
    )
    for start in range(0, num_paired, _COLUMNS_PER_COPY):
        chunk = slice(start, min(start + _COLUMNS_PER_COPY, num_paired))
        _add_in_pairs(histogram[chunk], bins[rows, chunk], weights)
    for start in range(0, len(rows), _ROWS_AT_ONCE):
        chunk = slice(start, start + _ROWS_AT_ONCE)
        _add_per_feature(
            histogram[num_paired:], bins[rows[chunk], num_paired:], weights[chunk]
        )


def _build_frontier_histograms(
    grower: TreeGrower, blocks: RDD, tree: Crown
) -> np.ndarray:
    accumulate = partial(
        _accumulate_residuals, grower.earlier, Routes.of([tree.nodes]), tree.counted
    )
    return aggregate_histograms(
        blocks, (len(tree.counted), grower.width, NUM_BINS), accumulate
    )


def _accumulate_residuals(
    earlier: Routes,
    tree: Routes,
    leaves: np.ndarray,
    histograms: np.ndarray,
    blocks: Iterable[Block],
) -> None:
    for bins, leaf_ids, labels in _iter_leaf_batches(
        blocks, tree, np.isin(np.arange(len(tree.lefts)), leaves)
    ):
        row_chunks = np.split(
            np.arange(len(bins)), range(_ROWS_AT_ONCE, len(bins), _ROWS_AT_ONCE)
        )
        weights = 1 + 1j * (
            labels
            - np.hstack([earlier.summed_values(bins.T, rows) for rows in row_chunks])
        )
        for histogram, leaf in zip(histograms, leaves, strict=True):
            rows = np.flatnonzero(leaf_ids == leaf)
            add_rows_to_histogram(histogram, bins, rows, weights[rows])


def _accumulate_leaf_values(
    tree: Routes, histograms: np.ndarray, blocks: Iterable[Block]
) -> None:
    for bins, leaf_ids, _ in _iter_leaf_batches(blocks, tree, tree.values != 0):
        add_rows_to_histogram(
            histograms[0], bins, np.arange(len(bins)), 1 + 1j * tree.values[leaf_ids]
        )


def _iter_leaf_batches(
    blocks: Iterable[Block], tree: Routes, leaf_mask: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the bins, leaf IDs and labels of rows in the selected leaves. Each batch overwrites the previous bins."""
    bins = None
    num_buffered = 0
    leaves = []
    labels = []
    for _, block_bins, block_labels in blocks:
        leaf_ids = next(tree.leaves(block_bins, np.arange(len(block_labels))))
        rows = np.flatnonzero(leaf_mask[leaf_ids])
        if num_buffered and num_buffered + len(rows) > len(bins):
            yield bins[:num_buffered], np.hstack(leaves), np.hstack(labels)
            num_buffered, leaves, labels = 0, [], []
        if bins is None or len(rows) > len(bins):
            bins = np.empty(
                (max(GATHERED_VALUES // len(block_bins), len(rows)), len(block_bins)),
                np.uint8,
            )
        block_bins.T.take(
            rows, axis=0, out=bins[num_buffered : num_buffered + len(rows)], mode="clip"
        )
        num_buffered += len(rows)
        leaves.append(leaf_ids[rows])
        labels.append(block_labels[rows])
    if num_buffered:
        yield bins[:num_buffered], np.hstack(leaves), np.hstack(labels)


def _get_larger_child_values(nodes: np.ndarray, node_ids: np.ndarray) -> np.ndarray:
    """Return the value of each given node's larger child, or the node's own value if it is a leaf."""
    left = nodes["left"][node_ids]
    larger_child = left + (nodes["rows"][left + (left > 0)] > nodes["rows"][left])
    return nodes["value"][np.where(left > 0, larger_child, node_ids)]


def _add_per_feature(
    histogram: np.ndarray, bins: np.ndarray, weights: np.ndarray
) -> None:
    """Add weights to each feature's histogram. Chunks share buffers, since allocating costs as much as accumulating."""
    num_features = bins.shape[1]
    chunk_size = min(_COLUMNS_AT_ONCE, bins.shape[1])
    if not num_features:
        return
    offsets = np.tile(np.arange(chunk_size) * NUM_BINS, (len(bins), 1))
    repeated_weights = weights.repeat(chunk_size)
    flat_indices = np.empty_like(offsets)
    end = num_features - num_features % chunk_size
    for start in range(0, end, chunk_size):
        flat_indices[:] = bins[:, start : start + chunk_size]
        flat_indices += offsets
        np.add.at(
            histogram[start : start + chunk_size].reshape(-1),
            flat_indices.ravel(),
            repeated_weights,
        )
    _add_per_feature(histogram[end:], bins[:, end:], weights)


def _add_in_pairs(histogram: np.ndarray, bins: np.ndarray, weights: np.ndarray) -> None:
    """Add weights two features at a time, reading adjacent bytes as a uint16 and compacting it to a joint bin index."""
    chunks = bins.view(f"V{_COLUMNS_AT_ONCE}").T
    flat_indices = np.empty(len(bins), np.intp)
    joint_histograms = np.empty(
        (_COLUMNS_AT_ONCE // 2, NUM_BINS, NUM_BINS), np.complex128
    )
    pairs, gaps = np.empty((2, len(bins), len(joint_histograms)), "<u2")
    for chunk, chunk_histogram in zip(
        chunks, histogram.reshape(len(chunks), -1, NUM_BINS), strict=True
    ):
        pairs.view(chunk.dtype)[:, 0] = chunk
        pairs -= np.multiply(
            np.right_shift(pairs, 8, out=gaps), 256 - NUM_BINS, out=gaps
        )
        joint_histograms.fill(0)
        for pair_histogram, pair in zip(
            joint_histograms.reshape(len(joint_histograms), -1), pairs.T, strict=True
        ):
            flat_indices[:] = pair
            np.add.at(pair_histogram, flat_indices, weights)
        chunk_histogram[0::2] += joint_histograms.sum(axis=1)
        chunk_histogram[1::2] += joint_histograms.sum(axis=2)
