"""Toxicity scoring with a convolutional network over hashed words, and per-language threshold calibration."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.arrays import (
    counts_to_offsets,
    owners,
    concat_ranges,
    run_offsets,
    salt_hashes,
)
from tidemark.llm.convolution import PADDING, ConvNet, split_into_windows
from tidemark.llm.joins import lookup_join
from tidemark.llm.sampling import (
    Sample,
    SampleLimits,
    draw_balanced_sample,
    text_fingerprint_columns,
)
from tidemark.llm.text import map_texts, split_normalized_words, iter_text_chunks
from tidemark.session import materialize

WINDOW_WORDS = 32

_BUCKET_BITS = 19
_STEM_BYTES = 4, 6
_FILTER_WIDTHS = 1, 2, 3
_FILTERS_PER_WIDTH = 16
_EMBEDDING_DIM = 8
# A batch is full once it has this many texts or this many words.
_BATCH_TEXTS, _BATCH_WORDS = 32, 1 << 18
_SYMBOL_DROPOUT = 0.15
_SCORE_BINS = 1000


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. Predicts the constant ``base_rate`` if the training labels had fewer than two classes."""

    network: ConvNet | None
    base_rate: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, based only on its words.

        Filters are pooled over the whole text, so a toxic passage counts regardless of text length. Null or empty text
        is scored as having no words. Duplicate rows get identical scores, and no other column is read or modified.
        """
        return map_texts(self.predict, "double", text)

    def predict(self, texts: pa.Array) -> pa.Array:
        if not self.network:
            return pa.array(np.full(len(texts), self.base_rate))
        return pa.array(
            self.network.probabilities(*_word_windows(*_word_symbols(texts)))[:, 1]
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    steps: int = 150,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on a bounded, class-balanced sample of the documents labelled 0 or 1 in ``labels``.

    Null keys and labels are ignored. A key with multiple labels is toxic if any of them is positive, and texts are
    deduplicated. With only one class, every score equals that class; with no labelled text, every score is 0.
    """
    fingerprints = docs.select(F.col(key).alias("key"), *text_fingerprint_columns(text))
    labelled = materialize(
        fingerprints.join(deduplicate_labels(labels, key, label), "key")
    )
    return train_toxicity_model(
        draw_balanced_sample(labelled, docs, text, limits, seed=seed), steps, seed
    )


def deduplicate_labels(
    labels: DataFrame, key: str = "doc_id", label: str = "toxic"
) -> DataFrame:
    """Return one binary ``label`` per ``key``: 1 if any of its labels is positive, otherwise 0."""
    binary_labels = labels.select(
        F.col(key).alias("key"),
        (F.col(label).cast("int") > 0).cast("int").alias("label"),
    )
    return binary_labels.dropna().groupBy("key").agg(F.max("label").alias("label"))


def train_toxicity_model(sample: Sample, steps: int, seed: int = 0) -> ToxicityModel:
    """Train on class-balanced batches of whole texts, then correct the output bias for the corpus base rate."""
    classes = np.array(sample.labels, np.int64)
    if len(set(sample.labels)) < 2:
        return ToxicityModel(None, float(classes.any()))
    symbols, counts = map(
        np.concatenate,
        zip(*map(_word_symbols, iter_text_chunks(sample.texts)), strict=True),
    )
    starts = counts_to_offsets(counts)
    rng = np.random.default_rng(seed)
    sampling_probs = 0.5 / np.bincount(classes)[classes]

    def generate_batches() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        while True:
            indices = rng.choice(len(classes), _BATCH_TEXTS, p=sampling_probs)
            indices = indices[counts_to_offsets(counts[indices])[:-1] < _BATCH_WORDS]
            words = symbols[concat_ranges(starts[indices], counts[indices])]
            words[rng.random(words.shape, np.float32) < _SYMBOL_DROPOUT] = PADDING
            yield *_word_windows(words, counts[indices]), classes[indices]

    # Pooling propagates gradients to only a few words per text, so initialize the embeddings from log-count ratios.
    embeddings = np.zeros((1 << _BUCKET_BITS, _EMBEDDING_DIM), np.float32)
    embeddings[:, 0] = _log_count_ratios(symbols, counts, classes)
    network = ConvNet(embeddings, _FILTER_WIDTHS, _FILTERS_PER_WIDTH, 2, rng)
    network.train(generate_batches(), steps, rate=0.02, embedding_rate=0.002)
    base_rate = float(np.average(classes, weights=sample.weights))
    network.bias[1] += np.log(base_rate / (1 - base_rate))
    return ToxicityModel(network, base_rate)


def calibrate_thresholds(
    scored: DataFrame, default: float = 0.5, min_examples: int = 5
) -> DataFrame:
    """Add the ``threshold`` that maximizes F1 per language to rows of ``language``, ``score`` and ``label``.

    All labelled rows are used; set the label to null to exclude a row. Thresholds lie midway between two labelled
    scores, and ties go to the highest. A language that is null, or has fewer than ``min_examples`` rows of either
    class, falls back to the global threshold, or to ``default`` if all languages combined also have too few.
    """
    score_bin = F.least(
        F.floor(F.col("score") * _SCORE_BINS), F.lit(_SCORE_BINS - 1)
    ).alias("bin")
    group_keys = F.when(
        F.col("language").isNotNull(), F.array("language", F.lit(None))
    ).otherwise(F.array("language"))
    histogram = (
        scored.dropna(subset=["score", "label"])
        .select(F.explode(group_keys).alias("language"), score_bin, "label")
        .groupBy("language", "bin")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("rows"))
    )
    language_window = Window.partitionBy("language")
    desc_bin_window = language_window.orderBy(F.desc("bin"))
    total_toxic = F.sum("toxic").over(language_window)
    total_rows = F.sum("rows").over(language_window)
    candidates = histogram.select(
        "language",
        (
            2
            * F.sum("toxic").over(desc_bin_window)
            / (F.sum("rows").over(desc_bin_window) + total_toxic)
        ).alias("f1"),
        (
            (F.col("bin") + F.lead("bin", 1, -1).over(desc_bin_window) + 1)
            / (2 * _SCORE_BINS)
        ).alias("threshold"),
        F.least(total_toxic, total_rows - total_toxic).alias("examples"),
    ).where(F.col("examples") >= min_examples)
    thresholds = materialize(
        candidates.groupBy("language").agg(
            F.max(F.struct("f1", "threshold"))["threshold"].alias("threshold")
        )
    )
    global_row = thresholds.where("language IS NULL").first()
    calibrated = lookup_join(scored.drop("threshold"), thresholds, "language", "left")
    return calibrated.fillna(
        {"threshold": global_row.threshold if global_row else default}
    )


def _word_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return four embedding indices per word, and the word count per text.

    Two come from the full word, so collisions on both are rare. Two come from stems shared with its inflected forms.
    """
    words = split_normalized_words(texts)
    word_hashes = words.hashes()
    stem_hashes = (salt_hashes(words.hashes(length), length) for length in _STEM_BYTES)
    hashes = np.column_stack([word_hashes, word_hashes >> _BUCKET_BITS, *stem_hashes])
    return (
        np.maximum(hashes.astype(np.int32) & ((1 << _BUCKET_BITS) - 1), PADDING + 1),
        words.counts,
    )


def _word_windows(
    symbols: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return split_into_windows(symbols, counts, WINDOW_WORDS, max(_FILTER_WIDTHS) - 1)


def _log_count_ratios(
    symbols: np.ndarray, counts: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Return each embedding row's log ratio of toxic to clean document frequency, discounted for sampling noise."""
    doc_freqs = np.zeros((2, 1 << _BUCKET_BITS))
    for column in symbols.T:
        pairs = np.sort(owners(counts) << _BUCKET_BITS | column)
        pairs = pairs[run_offsets(pairs)[:-1]]
        flat_indices = classes[pairs >> _BUCKET_BITS] << _BUCKET_BITS | pairs & (
            (1 << _BUCKET_BITS) - 1
        )
        doc_freqs += np.bincount(flat_indices, minlength=doc_freqs.size).reshape(2, -1)
    clean, toxic = doc_freqs
    odds = (toxic.sum() + 1) / (clean.sum() + 1)
    toxic_lower_bound = toxic - np.sqrt(toxic)
    expected_upper_bound = odds * (clean + np.sqrt(clean))
    return np.log((toxic_lower_bound + 1) / (expected_upper_bound + 1)).clip(min=0)
