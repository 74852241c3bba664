"""Exact shingle-set comparisons for the small group of texts within a single task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidemark.llm.arrays import (
    counts_to_offsets,
    owners,
    concat_ranges,
    run_offsets,
    segment_sums,
    salt_hashes,
)
from tidemark.llm.text import shingles, split_on_whitespace, iter_text_chunks

_MAX_MATRIX_CELLS = 1 << 22


def count_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct lowercased word shingles, their frequencies in it, and the distinct count per text."""
    words = split_on_whitespace(pc.utf8_lower(texts))
    hashes, counts = shingles(words.hashes(), words.counts, width)
    offsets = counts_to_offsets(counts)
    for segment in np.split(hashes, offsets[1:-1]):
        segment.sort()
    is_run_start = np.ones(len(hashes) + 1, bool)
    is_run_start[1:-1] = hashes[1:] != hashes[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        hashes[run_starts[:-1]],
        np.diff(run_starts),
        np.diff(np.searchsorted(run_starts, offsets)),
    )


class ShingleSets:
    """An inverted index from shingles to the texts that contain them, sorted by hash.

    Each shingle is salted with its occurrence number, which converts multisets to sets with the same similarity.
    """

    def __init__(self, texts: pa.Array, width: int) -> None:
        chunk_results = (
            count_shingles(chunk, width) for chunk in iter_text_chunks(texts)
        )
        hashes, frequencies, counts = map(
            np.concatenate, zip(*chunk_results, strict=True)
        )
        salted_hashes = salt_hashes(
            np.repeat(hashes, frequencies), concat_ranges(0, frequencies)
        )
        order = np.argsort(salted_hashes)
        self.sizes = segment_sums(frequencies, counts_to_offsets(counts))
        self.shingles, self.holders = salted_hashes[order], owners(self.sizes)[order]
        self.runs = run_offsets(self.shingles)

    def similarities(self) -> np.ndarray:
        """Return the pairwise Jaccard similarity matrix. Only the off-diagonal entries are valid."""
        num_texts = len(self.sizes)
        shared_runs = np.flatnonzero(np.diff(self.runs) > 1)
        intersections = np.zeros((num_texts, num_texts))
        batch_size = max(1, _MAX_MATRIX_CELLS // num_texts)
        for columns in (
            shared_runs[start : start + batch_size]
            for start in range(0, len(shared_runs), batch_size)
        ):
            lengths = self.runs[columns + 1] - self.runs[columns]
            incidence = np.zeros((num_texts, len(columns)), np.float32)
            incidence[
                self.holders[concat_ranges(self.runs[columns], lengths)],
                owners(lengths),
            ] = 1
            intersections += incidence @ incidence.T
        return intersections / np.maximum(
            self.sizes[:, None] + self.sizes - intersections, 1
        )

    def rare_shingles(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingles whose texts have a total weight below 1, sorted by text then hash, and their count per text."""
        is_rare = np.repeat(
            segment_sums(weights[self.holders], self.runs) < 1, np.diff(self.runs)
        )
        text_idx = self.holders[is_rare]
        return self.shingles[is_rare][np.argsort(text_idx, kind="stable")], np.bincount(
            text_idx, minlength=len(weights)
        )


def min_connected_ids(ids: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    """Return the minimum id in each id's connected component. ``adjacency`` must be symmetric; equal ids are connected."""
    adjacency = adjacency | (ids[:, None] == ids)
    roots = ids.copy()
    unvisited = adjacency.sum(axis=1) > 1
    while unvisited.any():
        component = frontier = adjacency[unvisited.argmax()]
        while frontier.any():
            frontier = adjacency[frontier].any(axis=0) & ~component
            component = component | frontier
        roots[component], unvisited[component] = ids[component].min(), False
    return roots
