"""BM25 postings and batched retrieval with block-max WAND (Ding and Suel, SIGIR 2011)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.arrays import counts_to_offsets, owners, concat_ranges, run_offsets

# Impacts are quantised to integers so that bounds and scores sum exactly. An entry's impacts sum to about this value.
SCORE_SCALE = 1 << 24

_LOW_32_MASK = (1 << 32) - 1
_TERM_MASK = (1 << 63) - 1
_SLOTS_PER_KEY = 8


def bm25_postings(entries: DataFrame, k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """Compute (``entry``, ``term``, ``impact``) postings from a materialized table of ``terms`` per unique ``entry``.

    An impact is the term's BM25 weight, normalised by the score the entry's own text would get as a query. This lets
    a single threshold apply to both short and long entries.
    """
    num_entries, mean_length = entries.agg(F.count("*"), F.avg(F.size("terms"))).first()
    term_freqs = (
        entries.select(
            "entry", F.size("terms").alias("length"), F.explode("terms").alias("term")
        )
        .groupBy("entry", "length", "term")
        .agg(F.count("*").alias("tf"))
    )
    doc_freqs = term_freqs.groupBy("term").agg(F.count("*").alias("df"))
    idf = F.log1p((num_entries - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weight = (
        idf
        * F.col("tf")
        * (k1 + 1)
        / (F.col("tf") + k1 * (1 - b + b * F.col("length") / F.lit(mean_length)))
    )
    impact = F.ceil(
        SCORE_SCALE * weight / F.sum(weight).over(Window.partitionBy("entry"))
    )
    return term_freqs.join(doc_freqs, "term").select(
        "entry", "term", impact.alias("impact")
    )


class _SkipTable:
    """Radix lookup table over sorted, uniformly distributed keys. Most lookups avoid a binary search."""

    def __init__(self, keys: np.ndarray) -> None:
        max_key = int(keys.max(initial=0))
        self.keys = keys
        self.shift = (max_key // (_SLOTS_PER_KEY * len(keys) + 1)).bit_length()
        self.places = np.searchsorted(
            keys, np.arange((max_key >> self.shift) + 1) << self.shift
        )

    def seek(self, targets: np.ndarray) -> np.ndarray:
        """Return the position of the first key >= each target. Targets must not exceed the last key."""
        positions = self.places[targets >> self.shift]
        misses = np.flatnonzero(self.keys[positions] < targets)
        positions[misses] = np.searchsorted(self.keys, targets[misses])
        return positions


class BlockMaxIndex:
    """Inverted index with posting lists sorted by entry and split into blocks that store their last entry and max impact.

    Every list ends with a sentinel posting past the last entry, where exhausted cursors stop. A cursor stores its
    posting's rank in entry order, so sorting cursors as integers orders them by their current entry.
    """

    def __init__(self, postings: pa.Table, block_size: int = 4) -> None:
        terms, term_ids = np.unique(
            np.append(postings["term"].to_numpy() & _TERM_MASK, _TERM_MASK),
            return_inverse=True,
        )
        self.entries, entry_ids = np.unique(
            postings["entry"].to_numpy(), return_inverse=True
        )
        self.terms, self.past_last, self.postings = (
            _SkipTable(terms),
            len(self.entries),
            len(entry_ids),
        )
        term_ids = np.append(term_ids[:-1], np.arange(len(terms)))
        entry_ids = np.append(entry_ids, np.full(len(terms), self.past_last))
        impacts = np.append(
            postings["impact"].to_numpy(), np.zeros(len(terms), np.int64)
        )
        term_order = np.lexsort((entry_ids, term_ids))
        term_ids, entry_ids, impacts = (
            term_ids[term_order],
            entry_ids[term_order],
            impacts[term_order],
        )

        # Give each posting list a key range proportional to its length, so the keys are evenly distributed.
        list_offsets = run_offsets(term_ids)
        first_keys = list_offsets[term_ids] * (self.past_last + 1)
        key_steps = np.diff(list_offsets)[term_ids]
        self.lists = _SkipTable(first_keys + entry_ids * key_steps)
        is_block_start = concat_ranges(0, np.diff(list_offsets)) % block_size == 0
        self.block_last, self.block_max = (
            np.maximum.reduceat(values, np.flatnonzero(is_block_start))[
                is_block_start.cumsum() - 1
            ]
            for values in (entry_ids, impacts)
        )

        entry_order = np.argsort(entry_ids, kind="stable")
        self.rank_of = np.argsort(entry_order)
        self.first_rank_of_term = self.rank_of[list_offsets[:-1]]
        self.entry_at = entry_ids[entry_order]
        self.impact_at = impacts[entry_order]
        self.first_key_at = first_keys[entry_order]
        self.key_step_at = key_steps[entry_order]
        self.bound_at = np.maximum.reduceat(impacts, list_offsets[:-1])[
            term_ids[entry_order]
        ]
        self.first_rank_of_entry = np.searchsorted(
            self.entry_at, np.arange(self.past_last + 1)
        )

    def retrieve(
        self, terms: np.ndarray, counts: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Return the query, entry and score of matches scoring at least ``threshold``. Query i has ``counts[i]`` terms.

        Each WAND step is vectorised across all queries: find the pivot, check the block maxima, then score or skip.
        """
        min_score = max(1, round(threshold * SCORE_SCALE))
        cursors = self._open_cursors(terms & _TERM_MASK, counts)
        matches = [np.zeros((3, 0), np.int64)]
        while len(cursors):
            ranks = cursors & _LOW_32_MASK
            offsets = run_offsets(cursors >> 32)
            # The pivot is the first cursor whose cumulative upper bound reaches the threshold; no earlier entry can match.
            cumulative_bounds = counts_to_offsets(self.bound_at[ranks])
            pivots = (
                np.searchsorted(
                    cumulative_bounds, cumulative_bounds[offsets[:-1]] + min_score
                )
                - 1
            )
            active = np.flatnonzero(pivots < offsets[1:])
            starts = offsets[active]
            ends = offsets[active + 1]
            query_ids = cursors[offsets[active]] >> 32
            pivot_entries = self.entry_at[ranks[pivots[active]]]
            prefix_ends = np.searchsorted(
                cursors, query_ids << 32 | self.first_rank_of_entry[pivot_entries + 1]
            )
            prefix_lengths = prefix_ends - starts
            segment_starts = counts_to_offsets(prefix_lengths)[:-1]
            segment_ids = owners(prefix_lengths)
            prefix_ranks = ranks[
                np.arange(len(segment_ids)) + (starts - segment_starts)[segment_ids]
            ]
            first_keys = self.first_key_at[prefix_ranks]
            key_steps = self.key_step_at[prefix_ranks]

            pivot_positions = self.lists.seek(
                first_keys + pivot_entries[segment_ids] * key_steps
            )
            is_candidate = (
                np.add.reduceat(self.block_max[pivot_positions], segment_starts)
                >= min_score
            )
            is_aligned = self.entry_at[ranks[starts]] == pivot_entries
            if len(to_score := np.flatnonzero(is_candidate & is_aligned)):
                scores = np.add.reduceat(self.impact_at[prefix_ranks], segment_starts)[
                    to_score
                ]
                matches.append(
                    np.stack([query_ids[to_score], pivot_entries[to_score], scores])[
                        :, scores >= min_score
                    ]
                )

            # If the block maxima sum below the threshold, nothing can match until a block ends or the next cursor is reached.
            next_entries = np.where(
                prefix_ends < ends,
                self.entry_at[ranks[prefix_ends.clip(max=len(ranks) - 1)]],
                self.past_last,
            )
            skip_targets = np.minimum(
                np.minimum.reduceat(self.block_last[pivot_positions], segment_starts)
                + 1,
                next_entries,
            )
            targets = np.where(is_candidate, pivot_entries + is_aligned, skip_targets)
            new_ranks = self.rank_of[
                self.lists.seek(first_keys + targets[segment_ids] * key_steps)
            ]
            advanced = ((query_ids << 32)[segment_ids] | new_ranks)[
                new_ranks < self.postings
            ]
            cursors = np.sort(
                np.concatenate(
                    [advanced, cursors[concat_ranges(prefix_ends, ends - prefix_ends)]]
                )
            )
        query_ids, entry_ids, scores = np.concatenate(matches, axis=1)
        return query_ids, self.entries[entry_ids], np.minimum(scores / SCORE_SCALE, 1)

    def _open_cursors(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Open a cursor at the start of each distinct query term's posting list, packing query and rank into one integer."""
        positions = self.terms.seek(terms)
        in_vocabulary = np.flatnonzero(self.terms.keys[positions] == terms)
        cursors = np.sort(
            owners(counts)[in_vocabulary] << 32
            | self.first_rank_of_term[positions[in_vocabulary]]
        )
        return cursors[run_offsets(cursors)[:-1]]
