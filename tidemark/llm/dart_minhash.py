"""DartMinHash (Christiani, 2020): weighted MinHash signatures at a cost nearly independent of signature length.

Each element has a (weight, rank) plane of pseudorandom points, called darts, which hashing makes identical for all
sets. A dart hits a set if its weight is below the set's weight for that element. Each dart hashes to one signature
slot, which keeps the hit with the lowest rank. Two sets agree in a slot with probability equal to their weighted
Jaccard similarity.
"""

import math
from collections.abc import Iterator

import numpy as np

from tidemark.llm.arrays import owners, concat_ranges, salt_hashes

# Poisson(1) CDF for the number of darts in a unit area, scaled to 53 bits.
_POISSON_CDF_THRESHOLDS = (
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(16)]) * 2.0**53
).astype(np.uint64)
_HALF_HASH_RANGE = 2.0**32


def compute_signatures(
    elements: np.ndarray, weights: np.ndarray, counts: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return a row of ``num_hashes`` dart hashes per set. Set i is the next ``counts[i]`` elements, with positive weights.

    The first pass generates about ``num_hashes * (ln(num_hashes) + 2)`` hits per set. The few sets that still have an
    empty slot are retried with a higher rank limit. An empty set's signature is all zeros.
    """
    set_ids = owners(counts)
    total_weights = np.bincount(set_ids, weights, len(counts))
    signatures = np.zeros(len(counts) * num_hashes, np.uint64)
    min_ranks = np.full(len(signatures), np.inf)
    expected_hits = num_hashes * (math.log(num_hashes) + 2)
    while len(elements):
        for element_idx, darts, ranks in _generate_darts(
            elements, weights, expected_hits / total_weights[set_ids]
        ):
            slots = set_ids[element_idx] * num_hashes + (
                (salt_hashes(darts, 0) >> 32) * np.uint64(num_hashes) >> 32
            ).view(np.int64)
            np.minimum.at(min_ranks, slots, ranks)
            min_idx = np.flatnonzero(min_ranks[slots] == ranks)
            signatures[slots[min_idx]] = darts[min_idx]
        needs_retry = np.isinf(min_ranks).reshape(-1, num_hashes).any(axis=1)[set_ids]
        elements = elements[needs_retry]
        weights = weights[needs_retry]
        set_ids = set_ids[needs_retry]
        expected_hits = 1.5 * expected_hits
    return signatures.reshape(-1, num_hashes)


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield, per region, the element index, hash and rank of all darts within each element's weight and rank limit.

    Regions double in size along both axes. Each is divided into unit areas with a Poisson-distributed number of darts.
    """
    for weight_level in range(int(math.log2(weights.max() + 1)) + 1):
        weight_start = 2.0**weight_level - 1
        active = np.flatnonzero(weights > weight_start)
        for rank_level in range(
            int(math.log2(rank_limits[active].max(initial=0) + 1)) + 1
        ):
            rank_start = 2.0**rank_level - 1
            width = 2.0 ** (weight_level - rank_level)
            height = 2.0 ** (rank_level - weight_level)
            active = active[rank_limits[active] > rank_start]
            col_counts = np.minimum(
                np.ceil((weights[active] - weight_start) / width), 2**rank_level
            ).astype(np.int64)
            row_counts = np.minimum(
                np.ceil((rank_limits[active] - rank_start) / height), 2**weight_level
            ).astype(np.int64)
            element_idx = np.repeat(active, col_counts)
            col_idx = concat_ranges(0, col_counts)
            if weight_level:
                row_counts = np.repeat(row_counts, col_counts)
                element_idx = np.repeat(element_idx, row_counts)
                col_idx = np.repeat(col_idx, row_counts)
                row_idx = concat_ranges(0, row_counts)
            else:
                row_idx = np.zeros_like(col_idx)

            area_hashes = salt_hashes(
                elements[element_idx],
                ((col_idx << weight_level | row_idx) << 6 | weight_level) << 6
                | rank_level,
            )
            dart_counts = _sample_poisson(area_hashes)
            area_idx = owners(dart_counts)
            darts = salt_hashes(area_hashes[area_idx], concat_ranges(0, dart_counts))
            element_idx = element_idx[area_idx]
            dart_weights = weight_start + width * (
                col_idx[area_idx] + (darts >> 32).view(np.int64) / _HALF_HASH_RANGE
            )
            ranks = rank_start + height * (
                row_idx[area_idx] + darts.astype(np.uint32) / _HALF_HASH_RANGE
            )
            hits = np.flatnonzero(
                (dart_weights < weights[element_idx])
                & (ranks < rank_limits[element_idx])
            )
            yield element_idx[hits], darts[hits], ranks[hits]


def _sample_poisson(hashes: np.ndarray) -> np.ndarray:
    uniform = hashes >> 11
    counts = sum(
        (uniform >= threshold).view(np.int8)
        for threshold in _POISSON_CDF_THRESHOLDS[:4]
    ).astype(np.int64)
    tail_idx = np.flatnonzero(counts == 4)
    counts[tail_idx] = np.searchsorted(
        _POISSON_CDF_THRESHOLDS, uniform[tail_idx], "right"
    )
    return counts
