"""Detect benchmark contamination in training text.

Benchmark items are indexed by word n-grams, and overlapping windows of each document are used as BM25 queries. An item
is verified whenever it reaches the minimum score that a leak of it could have, so retrieval has no false negatives.
Words are normalised to lowercase letters and digits, so matching ignores case, punctuation and spacing. The corpus is
never shuffled.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import (
    counts_to_offsets,
    owners,
    concat_ranges,
    run_offsets,
    to_list_array,
)
from tidemark.llm.bm25 import SCORE_SCALE, BlockMaxIndex, bm25_postings
from tidemark.llm.text import map_texts, split_normalized_words, shingles
from tidemark.session import materialize

_ITEM_PARTS = ("question", "answer")
_LEAKS_SCHEMA = "array<struct<item_id long, score double, question_overlap double, answer_overlap double>>"
_LEAK_FIELDS = {"item_id": pa.int64()} | dict.fromkeys(
    ("score", "question_overlap", "answer_overlap"), pa.float64()
)


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for deciding whether a benchmark item has leaked.

    The overlap of a question or answer is the fraction of its words covered by matching n-grams of ``run_words`` words
    within a single span of text. A span can start anywhere, and its length is twice the item's plus three times
    ``passage_words``. An item has leaked if both overlaps reach ``min_overlap``, or if one does and at least
    ``min_words`` words match in total. Each index holds about ``index_words`` words; a larger benchmark is sharded
    across several indexes, and the corpus is scanned once per shard.
    """

    passage_words: int = 64
    run_words: int = 4
    min_overlap: float = 0.6
    min_words: int = 13
    index_words: int = 1_000_000

    def __post_init__(self) -> None:
        if (
            min(self.passage_words, self.run_words, self.index_words) < 1
            or self.min_overlap <= 0
        ):
            raise ValueError(
                "Lengths must be at least 1, and the least overlap must be positive."
            )

    def stretch_words(self, item_length: int) -> int:
        return 2 * item_length + 3 * self.passage_words

    def least_runs(self, *part_lengths: int) -> int:
        """Return a lower bound on the matching n-grams in any leak of an item with these question and answer lengths."""
        required_words = [
            max(1, int(self.min_overlap * length)) for length in part_lengths if length
        ]
        ngrams_for_both = sum(
            math.ceil(count / self.run_words) for count in required_words
        )
        return min(
            ngrams_for_both,
            math.ceil(max(self.min_words, min(required_words)) / self.run_words),
        )


@dataclass(frozen=True)
class LeakDetector:
    """One index shard, with the ``item_id``, ``question`` and ``answer`` of each entry, sorted by entry id.

    ``least_scores`` holds each entry's score threshold, ``widths`` the indexed n-gram sizes, and ``stride`` the maximum
    span length of any entry. Windows are two strides long, so every span is fully contained in some window.
    """

    index: BlockMaxIndex
    items: pa.Table
    least_scores: np.ndarray
    widths: tuple[int, ...]
    stride: int
    rule: LeakCriteria

    def leaks(self, text: Column | str) -> Column:
        """Return an array column of the items leaked in each text, with the score and overlaps of their best match."""
        return map_texts(self.search, _LEAKS_SCHEMA, text)

    def search(self, texts: pa.Array) -> pa.Array:
        words = split_normalized_words(texts)
        hashes = words.hashes()
        window_counts = np.maximum((words.counts - 1) // self.stride, 1)
        window_to_text = owners(window_counts)
        starts = words.offsets[window_to_text] + self.stride * concat_ranges(
            0, window_counts
        )
        ends = np.minimum(starts + 2 * self.stride, words.offsets[window_to_text + 1])

        best_matches: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for window_idx, item_idx, score in self._retrieve(
            hashes[concat_ranges(starts, ends - starts)], ends - starts
        ):
            text_idx = window_to_text[window_idx]
            window = (
                hashes[starts[window_idx] : ends[window_idx]].view(np.int64).tolist()
            )
            question, answer = (
                self.items[part][item_idx].values.to_numpy().tolist()
                for part in _ITEM_PARTS
            )
            if overlaps := self._best_stretch(question, answer, window):
                item_id = self.items["item_id"][item_idx].as_py()
                best_matches[text_idx][item_id] = max(
                    best_matches[text_idx].get(item_id, ()),
                    (sum(overlaps), float(score), *overlaps),
                )
        leaks = [
            [(item_id, *metrics[1:]) for item_id, metrics in matches.items()]
            for matches in best_matches
        ]
        return pa.array(leaks, pa.list_(pa.struct(_LEAK_FIELDS)))

    def _retrieve(self, hashes: np.ndarray, lengths: np.ndarray) -> Iterator[tuple]:
        """Return the (window index, item index, score) candidates whose score reaches the item's threshold."""
        ngrams, counts = zip(
            *(shingles(hashes, lengths, n) for n in self.widths), strict=True
        )
        terms = np.concatenate(ngrams).view(np.int64)[
            np.argsort(np.concatenate([*map(owners, counts)]), kind="stable")
        ]
        window_idx, entry_ids, scores = self.index.retrieve(
            terms, sum(counts), self.least_scores.min(initial=1)
        )
        item_idx = np.searchsorted(self.index.entries, entry_ids)
        meets_threshold = scores >= self.least_scores[item_idx]
        return zip(
            window_idx[meets_threshold],
            item_idx[meets_threshold],
            scores[meets_threshold],
            strict=True,
        )

    def _best_stretch(
        self, question: list[int], answer: list[int], window: list[int]
    ) -> list[float] | None:
        """Return the highest overlaps of any span in the window that meets the leak criteria, or None if no span does."""
        span_length = self.rule.stretch_words(len(question) + len(answer))
        max_overlaps = self._verify(question, answer, window)
        if not max_overlaps or len(window) <= span_length:
            return max_overlaps
        matches = sorted(
            match
            for part in (question, answer)
            for match in _find_ngram_spans(window, part, self.rule.run_words)
        )
        ends = sorted(end for _, end in matches)
        num_covered = 0
        candidates = []
        for start, _ in matches:
            # Skip spans that cover no new n-gram match, since they cannot improve on the previous span.
            prev_covered = num_covered
            num_covered = bisect_right(ends, start + span_length)
            if num_covered > prev_covered and (
                overlaps := self._verify(
                    question, answer, window[start : start + span_length]
                )
            ):
                if overlaps == max_overlaps:
                    return max_overlaps
                candidates.append(overlaps)
        return max(
            candidates, key=lambda overlaps: (sum(overlaps), overlaps), default=None
        )

    def _verify(
        self, question: list[int], answer: list[int], span: list[int]
    ) -> list[float] | None:
        """Return the question and answer overlaps if they meet the leak criteria. An empty part takes the other's overlap."""
        parts = [part for part in (question, answer) if part]
        matched_counts = [
            _count_overlapping_words(part, span, self.rule.run_words) for part in parts
        ]
        overlaps = [
            count / len(part) for count, part in zip(matched_counts, parts, strict=True)
        ]
        effective_overlap = (
            max(overlaps)
            if sum(matched_counts) >= self.rule.min_words
            else min(overlaps)
        )
        return (
            [overlaps[0], overlaps[-1]]
            if effective_overlap >= self.rule.min_overlap
            else None
        )


def prepare_benchmark_items(
    benchmark: DataFrame,
    key: str = "item_id",
    question: str = "text",
    answer: str | None = None,
) -> DataFrame:
    """Return each item's ``item_id`` and the word hashes of its ``question`` and ``answer``.

    Without an answer column, the last quarter of the words is used as the answer. Items with no words are dropped,
    duplicate rows are removed, and null ids are preserved.
    """
    items = benchmark.select(
        F.col(key).cast("long").alias("item_id"),
        _word_hashes(question).alias("question"),
        (_word_hashes(answer) if answer else F.lit(None)).alias("answer"),
    )
    if not answer:
        question_length = F.ceil(F.size("question") * 0.75).cast("int")
        parts = {
            "question": F.slice("question", 1, question_length),
            "answer": F.slice("question", question_length + 1, question_length),
        }
        items = items.withColumns(parts)
    return items.where(F.size("question") + F.size("answer") > 0).distinct()


def build_leak_detectors(
    items: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> Iterator[LeakDetector]:
    """Shard the output of ``prepare_benchmark_items`` into detectors of bounded size, using global term statistics."""
    terms = F.concat(*(_ngram_hashes(part, criteria.run_words) for part in _ITEM_PARTS))
    entries = materialize(
        items.withColumns({"terms": terms, "entry": F.monotonically_increasing_id()})
    )
    postings = bm25_postings(entries)
    (total_words,) = entries.agg(F.sum(F.size("question") + F.size("answer"))).first()
    num_shards = max(1, math.ceil((total_words or 0) / criteria.index_words))
    for shard in range(num_shards):
        in_shard = F.pmod(F.xxhash64("entry"), F.lit(num_shards)) == shard
        shard_items = (
            entries.where(in_shard).toArrow().sort_by("entry").combine_chunks()
        )
        yield _build_leak_detector(
            shard_items, postings.where(in_shard).toArrow(), criteria
        )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document and leaked item, with ``doc_id``, ``item_id``, ``score`` and both overlaps.

    Texts are searched in full, regardless of length; null and empty texts never match. Items with identical text,
    duplicate rows and null keys are all reported. The result is empty if either input is. Other columns are ignored.
    """
    all_leaks = None
    for detector in build_leak_detectors(items, criteria):
        leaks_by_doc = docs.select(
            F.col(key).alias("doc_id"), detector.leaks(text).alias("leaks")
        )
        shard_leaks = leaks_by_doc.select("doc_id", F.inline("leaks"))
        all_leaks = (
            shard_leaks
            if all_leaks is None
            else materialize(all_leaks).unionByName(shard_leaks)
        )
    return all_leaks


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    text: str = "text",
) -> DataFrame:
    """Drop the rows in which ``find_leaks`` would report a leak, preserving all columns."""
    for shard, detector in enumerate(build_leak_detectors(items, criteria)):
        docs = (materialize(docs) if shard else docs).where(
            F.size(detector.leaks(text)) == 0
        )
    return docs


def _build_leak_detector(
    items: pa.Table, postings: pa.Table, criteria: LeakCriteria
) -> LeakDetector:
    """Build a detector where each item's threshold is the score of its ``least_runs`` lowest-impact n-grams."""
    postings = postings.sort_by([("entry", "ascending"), ("term", "ascending")])
    impacts = postings["impact"].to_numpy()
    offsets = run_offsets(postings["entry"].to_numpy())
    lengths = [
        [len(items[part][item_idx]) for part in _ITEM_PARTS]
        for item_idx in range(len(items))
    ]
    min_scores = np.zeros(len(items))
    for item_idx, terms in enumerate(items["terms"]):
        # A repeated n-gram is scored once but matches at all of its positions, so split its impact among them.
        term_freqs = np.unique(terms.values.to_numpy(), return_counts=True)[1]
        ngram_impacts = np.sort(
            np.repeat(
                impacts[offsets[item_idx] : offsets[item_idx + 1]] // term_freqs,
                term_freqs,
            )
        )
        min_scores[item_idx] = min(
            ngram_impacts[: criteria.least_runs(*lengths[item_idx])].sum()
            / SCORE_SCALE,
            1,
        )
    ngram_sizes = {
        criteria.run_words,
        *(
            length
            for pair in lengths
            for length in pair
            if 0 < length < criteria.run_words
        ),
    }
    stride = criteria.stretch_words(max(map(sum, lengths), default=0))
    return LeakDetector(
        BlockMaxIndex(postings),
        items.drop_columns("terms"),
        min_scores,
        tuple(ngram_sizes),
        stride,
        criteria,
    )


def _word_hashes(text: str) -> Column:
    def hash_words(texts: pa.Array) -> pa.Array:
        words = split_normalized_words(texts)
        return to_list_array(words.hashes().view(np.int64), words.offsets)

    return map_texts(hash_words, "array<long>", text)


def _ngram_hashes(part: str, ngram_size: int) -> Column:
    @F.arrow_udf("array<long>")
    def hash_ngrams(word_lists: pa.Array) -> pa.Array:
        words = word_lists.flatten().to_numpy().view(np.uint64)
        lengths = word_lists.value_lengths().to_numpy()
        ngrams, counts = shingles(words, lengths, ngram_size)
        return to_list_array(ngrams.view(np.int64), counts_to_offsets(counts))

    return hash_ngrams(part)


def _find_ngram_spans(
    window: list[int], part: list[int], ngram_size: int
) -> list[tuple[int, int]]:
    """Return the start and end of each n-gram in ``window`` that also occurs in ``part``."""
    n = min(ngram_size, len(part))
    part_ngrams = set(_iter_ngrams(part, n))
    return [
        (start, start + n)
        for start, ngram in enumerate(_iter_ngrams(window, n))
        if ngram in part_ngrams
    ]


def _count_overlapping_words(part: list[int], span: list[int], ngram_size: int) -> int:
    """Count the words of ``part`` covered by n-grams shared with ``span``. A part shorter than n must match in full."""
    n = min(ngram_size, len(part))
    span_ngrams = set(_iter_ngrams(span, n))
    part_ngrams = _iter_ngrams(part, n)
    return len(
        {
            start + offset
            for start, ngram in enumerate(part_ngrams)
            if ngram in span_ngrams
            for offset in range(n)
        }
    )


def _iter_ngrams(words: list[int], n: int) -> Iterator[tuple[int, ...]]:
    return zip(*(words[offset:] for offset in range(n)), strict=False)
