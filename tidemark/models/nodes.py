"""Array-based regression trees and histogram-based split finding.

``cells`` is a matrix of shape (features, rows). A histogram has one complex number per feature and bin: the real part
is the sum of row weights and the imaginary part is the weighted sum of labels, so a single addition updates both.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tidemark.models.binning import NUM_BINS

# A row goes to child ``left``, or to ``left + 1`` if its ``column`` value exceeds ``cut``. Leaves have ``left == 0``.
NODE_DTYPE = np.dtype(
    [
        ("column", "i4"),
        ("left", "i4"),
        ("cut", "f8"),
        ("value", "f8"),
        ("gain", "f8"),
        ("rows", "f4"),
        ("depth", "i4"),
    ]
)
_SPLIT_DTYPE = np.dtype(
    [("column", "i4"), ("cut", "i4"), ("gain", "f8"), ("left", "c16"), ("total", "c16")]
)

# A gain below this is floating-point noise.
_MIN_GAIN = 1e-15
_CELLS_PER_BATCH = 16_384
_PAIRS_PER_BATCH = 100_000

# Above roughly this many rows per histogram, it is faster to accumulate feature pairs in a joint histogram.
_MIN_ROWS_FOR_PAIRING = 2 * NUM_BINS**2

# Rows spaced further apart than this share few cache lines, and are faster to read from a row-major copy.
_SPARSE_ROW_GAP = 24


@dataclass(frozen=True)
class TreeParams:
    """Hyperparameters for one tree. ``row_share`` is the row subsampling rate, or None for bootstrap sampling."""

    max_depth: int
    min_leaf_rows: int
    column_share: float
    row_share: float | None

    def may_split(self, nodes: np.ndarray) -> np.ndarray:
        return (
            (nodes["left"] == 0)
            & (nodes["depth"] < self.max_depth)
            & (nodes["rows"] >= 2 * self.min_leaf_rows)
        )

    def tried(self, num_features: int) -> int:
        """Return the number of candidate features per split."""
        return math.ceil(self.column_share * num_features)

    def draw_columns(
        self, num_nodes: int, num_features: int, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the candidate feature indices for each node, sorted in ascending order."""
        num_sampled = self.tried(num_features)
        if num_sampled >= num_features:
            return np.broadcast_to(np.arange(num_features), (num_nodes, num_features))
        return np.sort(
            rng.random((num_nodes, num_features)).argpartition(num_sampled, axis=1)[
                :, :num_sampled
            ],
            axis=1,
        )


@dataclass(frozen=True, eq=False)
class Routes:
    """Trees flattened into contiguous arrays up front, so that traversal needs no per-node setup.

    Each leaf points to itself.
    """

    roots: np.ndarray
    columns: np.ndarray
    lefts: np.ndarray
    cuts: np.ndarray
    values: np.ndarray
    depth: int

    @classmethod
    def of(cls, trees: Sequence[np.ndarray], binned: bool = True) -> "Routes":
        """Flatten trees for traversal over bin indices, or over raw feature values if ``binned`` is False."""
        nodes = np.concatenate([np.zeros(0, NODE_DTYPE), *trees])
        sizes = np.array(list(map(len, trees)), np.intp)
        roots = sizes.cumsum() - sizes
        is_leaf = nodes["left"] == 0
        lefts = np.where(
            is_leaf, np.arange(len(nodes)), nodes["left"] + roots.repeat(sizes)
        ).astype(np.int32)
        leaf_threshold, dtype = (NUM_BINS, np.uint8) if binned else (np.inf, np.float64)
        thresholds = np.where(is_leaf, leaf_threshold, nodes["cut"]).astype(dtype)
        return cls(
            roots,
            nodes["column"].copy(),
            lefts,
            thresholds,
            nodes["value"].copy(),
            nodes["depth"].max(initial=0),
        )

    def leaves(self, cells: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the leaf index of every row, one array per tree. Small inputs traverse several trees at once."""
        dtype = np.int32 if cells.size < 2**31 else np.int64
        rows, stride, step = (
            rows.astype(dtype),
            dtype(cells.shape[1]),
            max(1, _CELLS_PER_BATCH // max(len(rows), 1)),
        )
        if np.isfortran(cells):
            cells, rows, stride = cells.T, rows * dtype(len(cells)), dtype(1)
        for start in range(0, len(self.roots), step):
            node_ids = self.roots[start : start + step, None]
            for _ in range(max(self.depth, 1)):
                goes_right = cells.take(
                    self.columns.take(node_ids) * stride + rows
                ) > self.cuts.take(node_ids)
                node_ids = (self.lefts.take(node_ids) + goes_right).astype(np.intp)
            yield from node_ids

    def summed_values(self, cells: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the sum of each row's leaf values across all trees."""
        return sum(map(self.values.take, self.leaves(cells, rows)), np.zeros(len(rows)))


@dataclass(eq=False)
class CellReader:
    """Reads selected features and rows from a block's ``cells``."""

    cells: np.ndarray

    def pick(self, columns: np.ndarray, rows: np.ndarray) -> np.ndarray:
        if len(rows) * _SPARSE_ROW_GAP < self.cells.shape[1]:
            return self._by_row.take(rows, axis=0).T[columns]
        return np.array([self.cells[column].take(rows) for column in columns])

    @cached_property
    def _by_row(self) -> np.ndarray:
        return np.ascontiguousarray(self.cells.T)


def add_to_histograms(
    histograms: np.ndarray,
    cells: np.ndarray,
    rows: np.ndarray,
    slots: np.ndarray,
    stats: np.ndarray,
) -> None:
    """Add each row's ``stats`` (weight and weighted label) to its bins in the histogram indexed by its slot."""
    (num_nodes, num_features, _), flat = histograms.shape, histograms.reshape(-1)
    num_paired = (
        num_features - num_features % 2
        if len(rows) > _MIN_ROWS_FOR_PAIRING * (num_nodes + 1)
        else 0
    )
    if num_paired:
        _add_in_pairs(
            histograms[:, :num_paired], cells[:num_paired], rows, slots, stats
        )
    for start in range(0, len(rows), _CELLS_PER_BATCH):
        batch = slice(start, start + _CELLS_PER_BATCH)
        step = max(
            1, min(num_features - num_paired, _CELLS_PER_BATCH // len(rows[batch]))
        )
        offsets = np.add.outer(np.arange(step), slots[batch] * num_features) * NUM_BINS
        tiled_stats = np.tile(stats[batch], step)
        for column in range(num_paired, num_features, step):
            bins = cells[column : column + step].take(rows[batch], axis=1)
            np.add.at(
                flat[column * NUM_BINS :],
                (offsets[: len(bins)] + bins).ravel(),
                tiled_stats[: bins.size],
            )


def add_to_one_histogram(
    histogram: np.ndarray, cells: np.ndarray, stats: np.ndarray
) -> None:
    """Like ``add_to_histograms``, but for cells that contain only the rows of a single node."""
    num_paired = (
        len(cells) - len(cells) % 2 if len(stats) > _MIN_ROWS_FOR_PAIRING else 0
    )
    step = 2 * max(1, _PAIRS_PER_BATCH // (len(stats) + NUM_BINS**2))
    for start in range(0, num_paired, step):
        bins = cells[:num_paired][start : start + step]
        out = histogram[:num_paired][start : start + step]
        joint = np.zeros((len(bins) // 2, NUM_BINS, NUM_BINS), np.complex128)
        for table, idx in zip(
            joint.reshape(len(joint), -1),
            bins[0::2] * np.uint16(NUM_BINS) + bins[1::2],
            strict=True,
        ):
            np.add.at(table, idx.astype(np.intp), stats)
        out[0::2] += joint.sum(axis=2)
        out[1::2] += joint.sum(axis=1)
    idx = cells[num_paired:] + np.arange(num_paired, len(cells))[:, None] * NUM_BINS
    np.add.at(histogram.reshape(-1), idx.ravel(), np.tile(stats, len(idx)))


def find_best_splits(
    histograms: np.ndarray, params: TreeParams, rng: np.random.Generator
) -> np.ndarray:
    """Sample candidate features for each histogram and return the split that most reduces the squared error."""
    num_nodes, num_features, _ = histograms.shape
    columns = params.draw_columns(num_nodes, num_features, rng)
    if params.tried(num_features) < num_features:
        histograms = histograms[np.arange(num_nodes)[:, None], columns]
    return find_best_splits_for_columns(histograms, columns, params)


def find_best_splits_for_columns(
    histograms: np.ndarray, columns: np.ndarray, params: TreeParams
) -> np.ndarray:
    """Like ``find_best_splits``, but for histograms that cover only the sampled ``columns``."""
    num_nodes, num_sampled = columns.shape
    idx = np.arange(num_nodes)
    left = histograms.cumsum(axis=2).reshape(num_nodes, num_sampled * NUM_BINS)
    total = left[:, -1:]
    left_rows = left.real.copy()
    right_rows = total.real - left.real
    gains = np.square(left.imag - left_rows * (total.imag / np.maximum(total.real, 1)))
    gains /= np.maximum(left_rows * right_rows, 1)
    gains *= np.minimum(left_rows, right_rows) >= params.min_leaf_rows
    best = gains.argmax(axis=1)
    fields = (
        columns[idx, best // NUM_BINS],
        best % NUM_BINS,
        gains[idx, best] * total[:, 0].real,
        left[idx, best],
    )
    return np.rec.fromarrays([*fields, total[:, 0]], _SPLIT_DTYPE)


def apply_splits(
    nodes: np.ndarray, leaves: np.ndarray, splits: np.ndarray
) -> np.ndarray:
    """Return the nodes with two children appended for each leaf whose split exceeds the minimum gain."""
    has_gain = splits["gain"] > _MIN_GAIN
    parents = leaves[has_gain]
    valid_splits = splits[has_gain]
    sums = np.column_stack(
        [valid_splits["left"], valid_splits["total"] - valid_splits["left"]]
    ).ravel()
    children = np.zeros(len(sums), NODE_DTYPE)
    children["rows"], children["value"] = sums.real, sums.imag / sums.real
    children["depth"] = nodes["depth"][parents].repeat(2) + 1
    tree = np.concatenate([nodes, children])
    tree["rows"][leaves] = splits["total"].real
    tree["value"][leaves] = splits["total"].imag / np.maximum(splits["total"].real, 1)
    tree["left"][parents] = np.arange(len(nodes), len(tree), 2)
    for name in ("column", "cut", "gain"):
        tree[name][parents] = valid_splits[name]
    return tree


def _add_in_pairs(
    histograms: np.ndarray,
    cells: np.ndarray,
    rows: np.ndarray,
    slots: np.ndarray,
    stats: np.ndarray,
) -> None:
    """Accumulate two features per addition. Select sparse rows before pairing; skip selection if all rows are used."""
    num_nodes = len(histograms)
    num_rows = cells.shape[1]
    offsets = (slots * NUM_BINS**2).astype(np.min_scalar_type(num_nodes * NUM_BINS**2))
    is_sparse = 5 * len(rows) < num_rows
    uses_all_rows = np.array_equal(rows, np.arange(num_rows))
    step = 2 * max(1, _PAIRS_PER_BATCH // (num_rows + num_nodes * NUM_BINS**2))
    for start in range(0, len(cells), step):
        bins = cells[start : start + step]
        out = histograms[:, start : start + step].swapaxes(0, 1)
        if is_sparse:
            bins = bins.take(rows, axis=1)
        pairs = bins[0::2] * np.uint16(NUM_BINS) + bins[1::2]
        if not (is_sparse or uses_all_rows):
            pairs = pairs.take(rows, axis=1)
        joint = np.zeros((len(pairs), num_nodes, NUM_BINS, NUM_BINS), np.complex128)
        for table, idx in zip(
            joint.reshape(len(pairs), -1),
            pairs + offsets if num_nodes > 1 else pairs,
            strict=True,
        ):
            np.add.at(table, idx.astype(np.intp), stats)
        out[0::2] += joint.sum(axis=3)
        out[1::2] += joint.sum(axis=2)
