"""Distributed training of regression trees on binned rows.

Near the root, each level takes one histogram aggregation over all blocks. Only the smaller sibling's histogram is
built; the other is derived by subtracting it from the parent's. When nodes sample few features, every node gets a
histogram over just those features. Deeper in the tree the histograms would be larger than the data, so the rows are
shuffled once by node and each task grows its subtrees locally.
"""

import gc
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
from pyspark import RDD

from tidemark.models.binning import NUM_BINS, SEED, Block
from tidemark.models.nodes import (
    NODE_DTYPE,
    CellReader,
    Routes,
    TreeParams,
    add_to_histograms,
    add_to_one_histogram,
    find_best_splits,
    find_best_splits_for_columns,
    apply_splits,
)

# From this depth on, a node is grown locally in a single task once its value count is within the limit.
AGGREGATED_LEVELS = 8
LARGEST_BRANCH_VALUES = 16_000_000

# With more partitions than this, histograms are merged on the executors before being collected.
MOST_COLLECTED_PARTS = 16

# Small nodes are batched for local training into groups of about this many values.
GROUP_VALUES = 2_000_000

# Each pass covers as many trees as fit within this many histogram bins per task.
BINS_PER_PASS = 700_000

# Up to this feature fraction, aggregating both siblings' sampled features is cheaper than histogram subtraction.
LARGEST_NARROW_SHARE = 0.4

_LARGEST_PARTITION_VALUES = 32_000_000
_BINS_AT_ONCE = 65_536
_BITS = (NUM_BINS - 1).bit_length()

# Bootstrap sample counts follow a Poisson(1) distribution. This is its CDF, scaled to 65,536.
_POISSON = np.round(
    np.cumsum([2**16 / math.e / math.factorial(k) for k in range(12)])
).astype(np.intp)


@dataclass(frozen=True)
class TreeGrower:
    """Fits trees with parameters ``shape`` to the residuals of the ``earlier`` trees, using ``width`` features."""

    shape: TreeParams
    width: int
    earlier: Routes = Routes.of([])

    def trees(self, blocks: RDD, tree_ids: Sequence[int]) -> list[np.ndarray]:
        """Grow one tree per ID, which seeds its sampling. The trees share passes over the blocks."""
        frontiers = [
            (_SubsampledFrontier if self.is_narrow else Crown)(self, tree_id)
            for tree_id in tree_ids
        ]
        while active := self._next_pass(frontiers):
            requests = [
                (
                    frontier.columns,
                    frontier.number,
                    Routes.of([frontier.nodes]),
                    frontier.counted,
                )
                for frontier in active
            ]
            for frontier, histograms in zip(
                active, self._histograms(blocks, requests), strict=True
            ):
                frontier.add_level(histograms)
        return [
            self._with_branches(blocks, frontier.number, frontier.nodes)
            for frontier in frontiers
        ]

    @property
    def is_narrow(self) -> bool:
        """Whether a node's histogram covers only its sampled features."""
        return self.shape.tried(self.width) <= LARGEST_NARROW_SHARE * self.width

    @property
    def counted_width(self) -> int:
        return self.shape.tried(self.width) if self.is_narrow else self.width

    def suits_one_task(self, nodes: np.ndarray) -> np.ndarray:
        return (nodes["depth"] >= AGGREGATED_LEVELS) & (
            nodes["rows"] * self.width <= LARGEST_BRANCH_VALUES
        )

    def _next_pass(self, frontiers: list["Crown"]) -> list["Crown"]:
        """Select as many active frontiers as fit in one pass, regardless of their current depth."""
        active = [frontier for frontier in frontiers if len(frontier.counted)]
        cumulative_bins = (
            np.cumsum([len(frontier.counted) for frontier in active])
            * self.counted_width
            * NUM_BINS
        )
        return active[: max(1, np.count_nonzero(cumulative_bins <= BINS_PER_PASS))]

    def _drawn(
        self, block: Block, number: int, tree: Routes, leaves: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the sampled rows in these leaves, with their slots (indices into ``leaves``), weights and residuals."""
        key, cells, labels = block
        weights = sample_row_weights(
            len(labels),
            self.shape.row_share,
            np.random.default_rng([SEED, 0, number, *key]),
        )
        rows = np.flatnonzero(weights > 0)
        slot_by_node = np.full(len(tree.lefts), -1)
        slot_by_node[leaves] = np.arange(len(leaves))
        slots = slot_by_node.take(next(tree.leaves(cells, rows)))
        selected = np.flatnonzero(slots >= 0)
        rows = rows[selected]
        return (
            rows,
            slots[selected],
            weights[rows],
            labels[rows] - self.earlier.summed_values(cells, rows),
        )

    def _histograms(self, blocks: RDD, requests: list[tuple]) -> list[np.ndarray]:
        """Aggregate leaf histograms over all blocks for each (columns, tree ID, routes, leaves) request."""
        ends = np.cumsum([len(leaves) for *_, leaves in requests])

        def accumulate(sums: np.ndarray, partition: Iterable[Block]) -> None:
            for block in partition:
                reader = CellReader(block[1])
                for (columns, *tree_args), histograms in zip(
                    requests, np.split(sums, ends[:-1]), strict=True
                ):
                    rows, slots, weights, residuals = self._drawn(block, *tree_args)
                    _accumulate_histograms(
                        histograms,
                        columns,
                        reader,
                        rows,
                        slots,
                        weights * (1 + 1j * residuals),
                    )

        return np.split(
            aggregate_histograms(
                blocks, (ends[-1], self.counted_width, NUM_BINS), accumulate
            ),
            ends[:-1],
        )

    def _with_branches(self, blocks: RDD, number: int, nodes: np.ndarray) -> np.ndarray:
        """Complete a tree: shuffle the rows of its splittable leaves into similar-sized groups and grow each locally."""
        leaves = np.flatnonzero(
            self.shape.may_split(nodes) & self.suits_one_task(nodes)
        )
        if not len(leaves):
            return nodes
        cumulative_sizes = nodes["rows"][leaves].cumsum(dtype=np.float64) * self.width
        bounds = np.append(
            np.unique(cumulative_sizes // GROUP_VALUES, return_index=True)[1],
            len(leaves),
        )
        groups = np.split(leaves, bounds[1:-1])
        tree = Routes.of([nodes])

        def key_by_group(block: Block) -> Iterator[tuple[int, tuple]]:
            rows, slots, weights, residuals = self._drawn(block, number, tree, leaves)
            for group_id, idx in _group_by_slot_range(slots, bounds):
                leaf_ids = (slots[idx] - bounds[group_id]).astype(
                    np.min_scalar_type(len(groups[group_id]))
                )
                yield group_id, (
                    block[0],
                    _pack_bins(block[1].take(rows[idx], axis=1)),
                    leaf_ids,
                    weights[idx],
                    residuals[idx],
                )

        def grow_group(
            keyed_chunks: tuple[int, Iterable[tuple]],
        ) -> tuple[int, np.ndarray]:
            group_id, chunks = keyed_chunks
            _, packed, leaf_ids, weights, residuals = zip(
                *sorted(chunks, key=lambda chunk: chunk[0]), strict=True
            )
            cells = np.hstack(
                [
                    _unpack_bins(bits, self.width, len(ids))
                    for bits, ids in zip(packed, leaf_ids, strict=True)
                ]
            )
            stats = np.hstack(weights) * (1 + 1j * np.hstack(residuals))
            rng = np.random.default_rng([SEED, 2, number, group_id])
            return group_id, self._branches(
                nodes[groups[group_id]], cells, np.hstack(leaf_ids), stats, rng
            )

        max_tasks = max(
            blocks.context.defaultParallelism,
            math.ceil(cumulative_sizes[-1] / _LARGEST_PARTITION_VALUES),
        )
        results = (
            blocks.flatMap(key_by_group)
            .groupByKey(min(max_tasks, len(groups)), int)
            .map(grow_group)
            .collectAsMap()
        )
        node_arrays = [nodes.copy()]
        num_nodes = len(nodes)
        for group_id, roots in enumerate(groups):
            subtrees = results.pop(group_id).copy()
            subtrees["left"][subtrees["left"] > 0] += num_nodes - len(roots)
            node_arrays[0][roots] = subtrees[: len(roots)]
            node_arrays.append(subtrees[len(roots) :])
            num_nodes += len(node_arrays[-1])
        return np.concatenate(node_arrays)

    def _branches(
        self,
        nodes: np.ndarray,
        cells: np.ndarray,
        leaf_ids: np.ndarray,
        stats: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Grow full-depth subtrees from leaves whose rows are all local. ``leaf_ids`` maps each row to its leaf."""
        rows = np.arange(len(leaf_ids))
        leaves = np.arange(len(nodes))
        step = max(1, _BINS_AT_ONCE // (self.width * NUM_BINS))
        while len(leaves):
            slots = np.searchsorted(leaves, leaf_ids)
            splits = []
            bounds = np.append(np.arange(0, len(leaves), step), len(leaves))
            for batch, idx in _group_by_slot_range(slots, bounds):
                histograms = np.zeros(
                    (bounds[batch + 1] - bounds[batch], self.width, NUM_BINS),
                    np.complex128,
                )
                add_to_histograms(
                    histograms,
                    cells,
                    rows[idx],
                    slots[idx] - bounds[batch],
                    stats[rows[idx]],
                )
                splits.append(find_best_splits(histograms, self.shape, rng))
            prev_count = len(nodes)
            nodes = apply_splits(nodes, leaves, np.concatenate(splits))
            is_open = self.shape.may_split(nodes) & (
                np.arange(len(nodes)) >= prev_count
            )
            left = nodes["left"][leaf_ids]
            leaf_ids = np.where(
                left > 0,
                left
                + (cells[nodes["column"][leaf_ids], rows] > nodes["cut"][leaf_ids]),
                leaf_ids,
            )
            rows = rows[is_open[leaf_ids]]
            leaf_ids = leaf_ids[is_open[leaf_ids]]
            leaves = np.flatnonzero(is_open)
        return nodes


class Crown:
    """The upper levels of a growing tree and its frontier. ``counted`` holds the leaves to aggregate next."""

    columns: np.ndarray | None = None

    def __init__(self, grower: TreeGrower, number: int) -> None:
        self.number = number
        self.nodes = np.zeros(1, NODE_DTYPE)
        self.counted = np.zeros(1, np.intp)
        self._growth = grower
        self._random = np.random.default_rng([SEED, 1, number])
        self._siblings = self.counted[:0]
        self._parents = None
        self._is_open = np.ones(1, bool)

    def add_level(self, histograms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Grow a level from the ``counted`` leaves' histograms. Return all evaluated leaves and their histograms."""
        if self._parents is not None:
            sibling_histograms = self._parents - histograms
            sibling_histograms.imag *= sibling_histograms.real > 0
            histograms = np.concatenate([histograms, sibling_histograms])
        leaves = np.append(self.counted, self._siblings)
        leaves, histograms = (
            leaves[self._is_open[leaves]],
            histograms[self._is_open[leaves]],
        )
        chunks = np.array_split(
            histograms, min(len(leaves), math.ceil(histograms.size / _BINS_AT_ONCE))
        )
        splits = np.concatenate(
            [
                find_best_splits(chunk, self._growth.shape, self._random)
                for chunk in chunks
            ]
        )
        self._parents = histograms[self._split(leaves, splits)]
        return leaves, histograms

    def _split(self, leaves: np.ndarray, splits: np.ndarray) -> np.ndarray:
        """Split the leaves and return the positions of those with a child that remains on the frontier."""
        nodes = apply_splits(self.nodes, leaves, splits)
        is_open = self._growth.shape.may_split(nodes) & ~self._growth.suits_one_task(
            nodes
        )
        split_idx = np.flatnonzero(nodes["left"][leaves])
        left = nodes["left"][leaves[split_idx]]
        has_open_child = is_open[left] | is_open[left + 1]
        left = left[has_open_child]
        right_is_smaller = nodes["rows"][left + 1] < nodes["rows"][left]
        self.counted, self._siblings = left + right_is_smaller, left + ~right_is_smaller
        self.nodes, self._is_open = nodes, is_open
        return split_idx[has_open_child]


class _SubsampledFrontier(Crown):
    """A frontier that samples each leaf's ``columns`` up front, so histograms can skip all other features."""

    def __init__(self, grower: TreeGrower, number: int) -> None:
        super().__init__(grower, number)
        self._draw()

    def add_level(self, histograms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        leaves = self.counted
        self._split(
            leaves,
            find_best_splits_for_columns(histograms, self.columns, self._growth.shape),
        )
        self._draw()
        return leaves, histograms

    def _draw(self) -> None:
        leaves = np.append(self.counted, self._siblings)
        self.counted = leaves[self._is_open[leaves]]
        self.columns = self._growth.shape.draw_columns(
            len(self.counted), self._growth.width, self._random
        )


def aggregate_histograms(
    blocks: RDD,
    size: tuple[int, ...],
    count: Callable[[np.ndarray, Iterable[Block]], None],
) -> np.ndarray:
    """Sum histograms across partitions. The ``count`` callback adds a partition's blocks to its histograms in place."""

    def aggregate_partition(partition: Iterable[Block]) -> Iterator[list[tuple]]:
        _freeze_loaded_modules()
        sums = np.zeros(size, np.complex128)
        count(sums, partition)
        yield _to_sparse_histograms(sums)

    partials = blocks.mapPartitions(aggregate_partition)
    while partials.getNumPartitions() > MOST_COLLECTED_PARTS:
        partials = _merged(partials, size)
    return _added_up(partials.collect(), size)


def sample_row_weights(
    count: int, share: float | None, rng: np.random.Generator
) -> np.ndarray:
    """Return each row's sample count, using Bernoulli sampling at rate ``share``, or bootstrapping if it is None."""
    if share is None:
        inverse_cdf = np.arange(len(_POISSON), dtype=np.uint8).repeat(
            np.diff(_POISSON, prepend=0)
        )
        return inverse_cdf.take(rng.integers(2**16, size=count, dtype=np.uint16))
    return (
        (rng.random(count) < share).view(np.uint8)
        if share < 1
        else np.ones(count, np.uint8)
    )


@cache
def _freeze_loaded_modules() -> None:
    """Exclude loaded objects from the full garbage collection after every task. Runs once per Python worker.

    Each tree level is a short task, after which the collector would otherwise rescan NumPy, pandas and Arrow objects.
    """
    gc.collect()
    gc.freeze()


def _accumulate_histograms(
    histograms: np.ndarray,
    columns: np.ndarray | None,
    reader: CellReader,
    rows: np.ndarray,
    slots: np.ndarray,
    stats: np.ndarray,
) -> None:
    """Add rows to their slots' histograms, which cover each slot's ``columns``, or all features if that is None."""
    if columns is None:
        add_to_histograms(histograms, reader.cells, rows, slots, stats)
        return
    for slot, idx in _group_by_slot_range(
        slots.astype(np.min_scalar_type(len(columns))), np.arange(len(columns) + 1)
    ):
        add_to_one_histogram(
            histograms[slot],
            reader.pick(columns[slot], rows.take(idx)),
            stats.take(idx),
        )


def _group_by_slot_range(
    slots: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (range index, positions in ``slots``) for each non-empty range between consecutive bounds."""
    order = slots.argsort(kind="stable")
    for range_idx, (start, end) in enumerate(
        pairwise(np.searchsorted(slots[order], bounds))
    ):
        if end > start:
            yield range_idx, order[start:end]


def _to_sparse_histograms(histograms: np.ndarray) -> list[tuple]:
    """Encode histograms for transfer. Each chunk becomes a bitmask of non-empty bins plus their weights and sums."""

    def encode_chunk(chunk: np.ndarray) -> tuple[np.ndarray, ...]:
        mask = chunk.real > 0
        stats = chunk.take(np.flatnonzero(mask))
        weights = stats.real.astype(np.int64)
        return (
            np.packbits(mask),
            weights.astype(np.min_scalar_type(weights.max(initial=0))),
            stats.imag.copy(),
        )

    return list(map(encode_chunk, _pieces(histograms)))


def _added_up(parts: Iterable[list[tuple]], size: tuple[int, ...]) -> np.ndarray:
    total = np.zeros(size, np.complex128)
    for chunk, *sparse_chunks in zip(_pieces(total), *parts, strict=True):
        for bitmask, weights, sums in sparse_chunks:
            stats = np.empty(len(sums), np.complex128)
            stats.real, stats.imag = weights, sums
            np.add.at(chunk, np.flatnonzero(np.unpackbits(bitmask).view(bool)), stats)
    return total


def _pieces(histograms: np.ndarray) -> list[np.ndarray]:
    """Split the flattened histograms into views small enough to fit in the CPU cache."""
    return np.split(
        histograms.reshape(-1),
        range(_BINS_AT_ONCE // 4, histograms.size, _BINS_AT_ONCE // 4),
    )


def _merged(parts: RDD, size: tuple[int, ...]) -> RDD:
    """Merge the histograms of adjacent partitions on the executors, in a deterministic order."""
    fan_in = MOST_COLLECTED_PARTS
    keyed = parts.mapPartitionsWithIndex(
        lambda index, items: ((index // fan_in, (index, part)) for part in items)
    )
    grouped = keyed.groupByKey(
        math.ceil(parts.getNumPartitions() / fan_in), int
    ).values()
    return grouped.map(
        lambda group: _to_sparse_histograms(
            _added_up((part for _, part in sorted(group)), size)
        )
    )


def _pack_bins(cells: np.ndarray) -> np.ndarray:
    """Pack bin indices into bit planes, dropping the unused high bits."""
    return np.array([np.packbits(cells & (1 << bit)) for bit in range(_BITS)])


def _unpack_bins(packed: np.ndarray, num_features: int, count: int) -> np.ndarray:
    planes = np.unpackbits(packed, axis=1, count=num_features * count)
    return sum(plane * np.uint8(1 << bit) for bit, plane in enumerate(planes)).reshape(
        num_features, count
    )
