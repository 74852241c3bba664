"""Language identification with a byte-level convolutional network."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import from_binary_array, concat_ranges, segment_sums
from tidemark.llm.convolution import ConvNet, split_into_windows
from tidemark.llm.sampling import (
    Sample,
    SampleLimits,
    draw_balanced_sample,
    text_fingerprint_columns,
)
from tidemark.llm.text import map_texts
from tidemark.session import materialize

UNDETERMINED = "und"
WINDOW_BYTES = 128

_FILTER_WIDTHS = 2, 3, 4, 5
_FILTERS_PER_WIDTH = 16
_EMBEDDING_DIM = 8
_WINDOWS_PER_BATCH = 64


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier and its labels. ``network`` is ``None`` if there was no training data."""

    languages: list[str]
    network: ConvNet | None

    def identify(self, text_col: Column | str) -> Column:
        """Return a struct of the most likely ``language`` and its ``score``, the mean probability over all bytes.

        Every window is scored, regardless of text length. A text that is null, empty or has no letters returns ``und``
        with score 0, as does every text if the model is untrained. Ties go to the language that sorts first.
        Duplicate rows get identical results, and no other column is read or modified.
        """
        return map_texts(self.predict, "language string, score double", text_col)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_indices = np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
        if self.network and len(valid_indices):
            data, byte_offsets = from_binary_array(texts.take(valid_indices))
            sizes = np.diff(byte_offsets)
            windows, window_offsets = _byte_windows(data, sizes)
            window_sizes = np.count_nonzero(windows[:, 0, :WINDOW_BYTES], axis=1)
            mean_probs = (
                segment_sums(
                    self.network.probabilities(windows) * window_sizes[:, None],
                    window_offsets,
                )
                / sizes[:, None]
            )
            labels[valid_indices] = np.array(self.languages, object)[
                mean_probs.argmax(axis=1)
            ]
            scores[valid_indices] = mean_probs.max(axis=1).clip(max=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["language", "score"]
        )


def fit_language_model(
    docs_df: DataFrame,
    limits: SampleLimits = SampleLimits(),
    steps: int = 800,
    text_col: str = "text",
    language_col: str = "lang",
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on a bounded, language-balanced sample of the rows that have both a text and a language.

    Duplicate texts count once. Empty input returns an untrained model with no languages.
    """
    labelled_df = materialize(
        docs_df.select(
            F.col(language_col).cast("string").alias("label"),
            *text_fingerprint_columns(text_col),
        )
    )
    return train_language_model(
        draw_balanced_sample(labelled_df, docs_df, text_col, limits, seed=seed),
        steps,
        seed,
    )


def train_language_model(sample: Sample, steps: int, seed: int = 0) -> LanguageModel:
    """Train on random windows of the sample's texts, each labelled with the language of its text."""
    if not sample.labels:
        return LanguageModel([], None)
    languages, class_ids = np.unique(
        np.array(sample.labels, object), return_inverse=True
    )
    data, byte_offsets = from_binary_array(sample.texts)
    rng = np.random.default_rng(seed)
    sampling_probs = 1 / np.bincount(class_ids)[class_ids] / len(languages)

    def generate_batches() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        while True:
            batch_indices = rng.choice(
                len(class_ids), _WINDOWS_PER_BATCH, p=sampling_probs
            )
            starts = rng.integers(
                byte_offsets[batch_indices], byte_offsets[batch_indices + 1]
            )
            sizes = np.minimum(byte_offsets[batch_indices + 1] - starts, WINDOW_BYTES)
            yield *_byte_windows(data[concat_ranges(starts, sizes)], sizes), class_ids[
                batch_indices
            ]

    network = ConvNet(
        rng.normal(size=(257, _EMBEDDING_DIM)),
        _FILTER_WIDTHS,
        _FILTERS_PER_WIDTH,
        len(languages),
        rng,
    )
    network.train(generate_batches(), steps, rate=0.01, embedding_rate=0.03)
    return LanguageModel(languages.tolist(), network)


def _byte_windows(data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split bytes into windows, encoding each byte as its value plus one to reserve 0 for padding."""
    return split_into_windows(
        data.astype(np.uint16)[:, None] + 1,
        sizes,
        WINDOW_BYTES,
        max(_FILTER_WIDTHS) - 1,
    )
