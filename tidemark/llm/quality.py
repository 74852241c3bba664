"""A weakly supervised quality classifier that needs no manual labels.

Heuristic labelling functions vote on every document. Expectation-maximisation estimates each function's accuracy from
their agreement, which converts a document's votes into a probability of being good. These soft labels train a linear
model on hashed features, which can also score documents on which every labelling function abstains.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import owners, segment_sums, salt_hashes
from tidemark.llm.sampling import (
    Sample,
    SampleLimits,
    draw_balanced_sample,
    text_fingerprint_columns,
)
from tidemark.llm.text import (
    DIGIT,
    SYMBOL,
    UPPER,
    WordSpans,
    map_texts,
    shingles,
    split_on_whitespace,
    iter_text_chunks,
)
from tidemark.session import materialize

ABSTAIN, BAD, GOOD = range(3)
MIN_SCORE = 0.5

_MAX_LABELLING_FUNCTIONS = 12
_FEATURE_BITS = 18
_METRIC_BINS = 20
# Smoothing prior: each labelling function starts with this many pseudo-votes per class, at this accuracy.
_PRIOR_VOTES, _PRIOR_ACCURACY = 2.0, 0.9


@dataclass(frozen=True)
class LabellingFunction:
    """A threshold rule that votes good on low metric values and bad on high ones. Abstains in between and on short texts."""

    measure: str
    good_up_to: float
    bad_from: float
    min_words: int = 12


LABELLING_FUNCTIONS = (
    LabellingFunction("symbol_words", 0.05, 0.2),
    LabellingFunction("letterless_words", 0.1, 0.25),
    LabellingFunction("marked_words", 0.35, 0.5, min_words=25),
    LabellingFunction("mark_bytes", 0.07, 0.1, min_words=25),
    LabellingFunction("doubled_marks", 0.05, 0.2),
    LabellingFunction("capital_words", 0.1, 0.4),
    LabellingFunction("stutters", 0.08, 0.25),
    LabellingFunction("repeated_pairs", 0.25, 0.5),
    LabellingFunction("repeated_phrases", 0.15, 0.4),
    LabellingFunction("repeated_lines", 0.15, 0.4),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document, and each labelling function's accuracy on good and bad documents."""

    good_share: float
    right_on_good: np.ndarray
    right_on_bad: np.ndarray

    def evidence(self) -> np.ndarray:
        """Return each labelling function's log-likelihood ratios (good vs. bad) for abstain, bad and good votes."""
        bad_vote = np.log((1 - self.right_on_good) / self.right_on_bad)
        good_vote = np.log(self.right_on_good / (1 - self.right_on_bad))
        return np.column_stack([np.zeros_like(bad_vote), bad_vote, good_vote])

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its array of votes."""
        terms = (
            F.lit(log_ratios)[votes[lf_idx]]
            for lf_idx, log_ratios in enumerate(self.evidence().tolist())
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(_logit(self.good_share)))))


@dataclass(frozen=True)
class QualityModel:
    """A linear model over hashed features, with the label model that produced its training labels."""

    labels: LabelModel
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is good, scoring the full text without truncation.

        Null, empty and whitespace-only texts score 0. Duplicate rows get the same score, and no other column
        is read or modified.
        """
        return map_texts(self.predict, "double", text)

    def predict(self, texts: pa.Array) -> pa.Array:
        words = split_on_whitespace(texts)
        text_idx, feature_idx, values = _extract_features(words)
        log_odds = (
            np.bincount(text_idx, self.weights[feature_idx] * values, len(texts))
            + self.bias
        )
        return pa.array(_sigmoid(log_odds) * (words.counts > 0))


def fit_quality_model(
    docs: DataFrame,
    labelling_functions: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    limits: SampleLimits = SampleLimits(rows=4_000, text_bytes=12 << 20),
    text: str = "text",
    seed: int = 0,
) -> QualityModel:
    """Estimate labelling function accuracies from all documents, then fit the scorer on a bounded sample.

    The estimation collects only one count per vote pattern, so its size is bounded by the number of labelling
    functions. Empty input produces a model that accepts any text with at least one word.
    """
    if not 0 < len(labelling_functions) <= _MAX_LABELLING_FUNCTIONS:
        raise ValueError(f"Use between 1 and {_MAX_LABELLING_FUNCTIONS} labellers.")
    votes = map_texts(
        lambda texts: pa.array(
            list(apply_labelling_functions(texts, labelling_functions))
        ),
        "array<tinyint>",
        text,
    )
    votes_df = materialize(
        docs.select(votes.alias("votes"), *text_fingerprint_columns(text))
    )
    pattern_counts = sorted(votes_df.groupBy("votes").count().collect())
    label_model = estimate_accuracies(
        np.array([pattern for pattern, _ in pattern_counts], np.int64).reshape(
            -1, len(labelling_functions)
        ),
        np.array([count for _, count in pattern_counts]),
    )
    labelled_df = votes_df.withColumn("label", label_model.posterior(F.col("votes")))
    return train_scorer(
        label_model,
        draw_balanced_sample(
            labelled_df, docs, text, limits, F.col("label") >= 0.5, seed
        ),
    )


def drop_low_quality(
    docs: DataFrame, min_score: float = MIN_SCORE, text: str = "text"
) -> DataFrame:
    """Fit a quality model on ``docs`` and keep the rows scoring at least ``min_score``, with all their columns."""
    return docs.where(fit_quality_model(docs, text=text).score(text) >= min_score)


def apply_labelling_functions(
    texts: pa.Array,
    labelling_functions: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labelling function."""
    words = split_on_whitespace(texts)
    metrics = _compute_quality_metrics(words, words.hashes())
    votes = np.full((len(texts), len(labelling_functions)), ABSTAIN, np.int8)
    for column, lf in zip(votes.T, labelling_functions, strict=True):
        has_min_words = words.counts >= lf.min_words
        column[has_min_words & (metrics[lf.measure] <= lf.good_up_to)] = GOOD
        column[has_min_words & (metrics[lf.measure] >= lf.bad_from)] = BAD
    return votes


def estimate_accuracies(
    patterns: np.ndarray, counts: np.ndarray, max_iter: int = 500
) -> LabelModel:
    """Fit the label model to vote patterns by expectation-maximisation, assuming votes are independent given the class.

    Posteriors are initialised so that each bad vote divides a document's probability of being good by four.
    """
    p_good = 0.25 ** np.count_nonzero(patterns == BAD, axis=1)

    def estimate_accuracy(class_counts: np.ndarray, correct_vote: int) -> np.ndarray:
        num_correct = class_counts @ (patterns == correct_vote)
        num_votes = class_counts @ (patterns != ABSTAIN)
        return (num_correct + _PRIOR_VOTES * _PRIOR_ACCURACY) / (
            num_votes + _PRIOR_VOTES
        )

    for _ in range(max_iter):
        prior = (p_good @ counts + _PRIOR_VOTES * _PRIOR_ACCURACY) / (
            counts.sum() + _PRIOR_VOTES
        )
        model = LabelModel(
            float(prior),
            estimate_accuracy(p_good * counts, GOOD),
            estimate_accuracy((1 - p_good) * counts, BAD),
        )
        log_ratios = model.evidence()[np.arange(patterns.shape[1]), patterns].sum(
            axis=1
        )
        p_good, prev_p_good = _sigmoid(_logit(prior) + log_ratios), p_good
        if np.allclose(p_good, prev_p_good, rtol=0, atol=1e-9):
            break
    return model


def train_scorer(
    label_model: LabelModel,
    sample: Sample,
    num_steps: int = 150,
    learning_rate: float = 4.0,
) -> QualityModel:
    """Fit a logistic regression to the sample's soft labels using gradient descent with momentum."""
    bias = _logit(label_model.good_share)
    weights = np.zeros(1 << _FEATURE_BITS)
    if sample.labels:
        text_idx, feature_idx, values = _extract_merged_features(sample.texts)
        targets = np.array(sample.labels)
        sample_weights = sample.weights / sample.weights.sum()
        offsets = np.searchsorted(text_idx, np.arange(len(targets) + 1))
        momentum = np.zeros_like(weights)
        for _ in range(num_steps):
            errors = sample_weights * (
                _sigmoid(segment_sums(weights[feature_idx] * values, offsets) + bias)
                - targets
            )
            momentum = 0.9 * momentum + np.bincount(
                feature_idx, errors[text_idx] * values, len(weights)
            )
            weights -= learning_rate * momentum
    return QualityModel(label_model, weights.astype(np.float32), bias)


def _compute_quality_metrics(
    words: WordSpans, hashes: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the low-quality signals for each text, as fractions between 0 and 1."""
    counts = words.counts
    lengths = words.ends - words.starts
    first, second_last, last = _boundary_char_classes(words)
    is_punct = (words.classes > 0) & (words.classes < DIGIT)
    punct_counts = np.diff(
        np.searchsorted(
            np.flatnonzero(is_punct),
            np.append(words.starts, len(words.data))[words.offsets],
        )
    )
    is_text_start = np.zeros(len(hashes) + 1, bool)
    is_text_start[words.offsets] = True

    def word_fraction(word_mask: np.ndarray) -> np.ndarray:
        return segment_sums(word_mask, words.offsets) / np.maximum(counts, 1)

    return {
        "symbol_words": word_fraction((first == SYMBOL) | (last == SYMBOL)),
        "letterless_words": word_fraction(
            np.maximum(np.maximum(first, last), second_last) <= DIGIT
        ),
        "marked_words": word_fraction(last < DIGIT),
        "mark_bytes": punct_counts
        / np.maximum(segment_sums(lengths, words.offsets), 1),
        "doubled_marks": word_fraction(
            (last < DIGIT) & (second_last < DIGIT) & (lengths > 1)
        ),
        "capital_words": word_fraction(
            (first == UPPER)
            & (words.classes[words.starts + 1] == UPPER)
            & (lengths > 2)
        ),
        "stutters": word_fraction((hashes == np.roll(hashes, 1)) & ~is_text_start[:-1]),
        "repeated_pairs": _duplicate_fraction(*shingles(hashes, counts, 2)),
        "repeated_phrases": _duplicate_fraction(*shingles(hashes, counts, 5)),
        "repeated_lines": word_fraction(
            _in_repeated_line(words, hashes, is_text_start)
        ),
    }


def _boundary_char_classes(
    words: WordSpans,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the character classes of each word's first, second-to-last and last bytes."""
    positions = words.starts, np.maximum(words.starts, words.ends - 2), words.ends - 1
    return tuple(words.classes[position] for position in positions)


def _duplicate_fraction(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    text_bits = len(counts).bit_length()
    keys = np.sort(
        owners(counts).astype(np.uint64) << (64 - text_bits) | hashes >> text_bits
    )
    duplicate_text_idx = keys[1:][keys[1:] == keys[:-1]] >> (64 - text_bits)
    return np.bincount(
        duplicate_text_idx.astype(np.intp), minlength=len(counts)
    ) / np.maximum(counts, 1)


def _in_repeated_line(
    words: WordSpans, hashes: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    """Flag each word whose line contains the same words as an earlier line of the same text."""
    is_line_start = is_text_start.copy()
    is_line_start[
        np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    ] = True
    offsets = np.flatnonzero(is_line_start)
    line_hashes = salt_hashes(
        segment_sums(hashes, offsets),
        np.searchsorted(words.offsets, offsets[:-1], "right"),
    )
    is_duplicate = np.ones(len(line_hashes), bool)
    is_duplicate[np.unique(line_hashes, return_index=True)[1]] = False
    return np.repeat(is_duplicate, np.diff(offsets))


def _extract_features(words: WordSpans) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse (text index, hashed feature, value) arrays of word and word-shape frequencies and binned metrics."""
    hashes = words.hashes()
    counts = words.counts
    text_idx = owners(words.counts)
    first, second_last, last = (
        classes.astype(np.uint64) for classes in _boundary_char_classes(words)
    )
    shapes = (
        first
        | second_last << 3
        | last << 6
        | np.minimum(words.ends - words.starts, 12).astype(np.uint64) << 9
    )
    # Fractions are noisy for short texts, so shrink their feature values towards zero.
    shrinkage = counts / (counts + 20)
    word_weights = (shrinkage / np.maximum(counts, 1))[text_idx]
    triples = [
        (text_idx, hashes, word_weights),
        (text_idx, salt_hashes(shapes, 0), word_weights),
    ]
    for metric_id, fractions in enumerate(
        _compute_quality_metrics(words, hashes).values(), start=1
    ):
        row_idx, bin_idx = np.nonzero(
            fractions[:, None] * _METRIC_BINS >= np.arange(_METRIC_BINS)
        )
        triples.append(
            (
                row_idx,
                salt_hashes(bin_idx.astype(np.uint64), metric_id),
                shrinkage[row_idx] / np.sqrt(_METRIC_BINS),
            )
        )
    text_idx, feature_hashes, values = map(np.concatenate, zip(*triples, strict=True))
    return text_idx, (feature_hashes >> (64 - _FEATURE_BITS)).view(np.int64), values


def _extract_merged_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extract sparse features sorted by text index, summing duplicate features within each text."""
    key_chunks, value_chunks, offset = [], [], 0
    for chunk in iter_text_chunks(texts):
        text_idx, feature_idx, values = _extract_features(split_on_whitespace(chunk))
        unique_keys, inverse = np.unique(
            (text_idx + offset) << _FEATURE_BITS | feature_idx, return_inverse=True
        )
        key_chunks.append(unique_keys)
        value_chunks.append(np.bincount(inverse, values))
        offset += len(chunk)
    keys = np.concatenate(key_chunks)
    return (
        keys >> _FEATURE_BITS,
        keys & ((1 << _FEATURE_BITS) - 1),
        np.concatenate(value_chunks),
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _logit(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))
