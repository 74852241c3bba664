"""Vectorized character classification, word splitting and word hashing for batches of texts."""

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.llm.arrays import (
    chunks,
    from_binary_array,
    counts_to_offsets,
    concat_ranges,
    salt_hashes,
    mix64,
)

SPACE, PUNCTUATION, SYMBOL, DIGIT, LOWER, UPPER = range(6)

# Small enough that the arrays derived from a chunk fit in the CPU cache.
CHUNK_BYTES = 1 << 19

# ASCII punctuation used in ordinary prose; all other ASCII punctuation is classified as SYMBOL.
_PROSE_PUNCTUATION = ".,;:!?'\"()-"
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return SPACE
    if category[0] in "LM":
        return UPPER if character.isupper() else LOWER
    if category[0] == "N":
        return DIGIT
    is_prose = (
        character in _PROSE_PUNCTUATION if character.isascii() else category[0] == "P"
    )
    return PUNCTUATION if is_prose else SYMBOL


_ASCII_CLASSES = bytes(_classify_character(chr(code)) for code in range(128)).ljust(
    256, b"\0"
)


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD. All operators read text this way."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def iter_text_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive chunks of whole texts, up to ``max_bytes`` each. An oversized text gets its own chunk."""
    return (texts[chunk] for chunk in chunks(from_binary_array(texts)[1], max_bytes))


def map_texts(
    func: Callable[[pa.Array], pa.Array], schema: str, text: Column | str
) -> Column:
    """Apply ``func`` chunk by chunk to compute one value per text. Only the text column is sent to Python."""

    @F.arrow_udf(schema)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_text_chunks(texts)])

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    return apply_in_chunks.asNondeterministic()(sanitize_text(text))


def translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def character_classes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte of UTF-8 text, the class of the character it belongs to."""
    classes = translate_bytes(data, _ASCII_CLASSES)
    non_ascii = np.flatnonzero(data >= 0x80)
    if len(non_ascii):
        encoded = data[non_ascii]
        characters = pc.dictionary_encode(
            np.frombuffer(encoded.tobytes().decode().encode("utf-32-le"), "<u4")
        )
        class_lookup = np.array(
            [
                _classify_character(chr(code))
                for code in characters.dictionary.to_pylist()
            ],
            np.uint8,
        )
        classes[non_ascii] = class_lookup[characters.indices.to_numpy()][
            np.cumsum(encoded >= 0xC0) - 1
        ]
    return classes


@dataclass(frozen=True)
class WordSpans:
    """Word spans for a batch of texts. Word i is ``data[starts[i]:ends[i]]``; ``offsets`` groups words by text."""

    data: np.ndarray
    classes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_bytes`` bytes."""
        uint64_view = np.ndarray(
            len(self.data),
            "<u8",
            np.append(self.data, np.zeros(8, np.uint8)),
            strides=1,
        )
        lengths = (self.ends - self.starts).clip(max=prefix_bytes)
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_words = np.flatnonzero(lengths > 8)
        block_counts = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, block_counts)
        offset = 8 * concat_ranges(1, block_counts)
        blocks = (
            uint64_view[self.starts[word_idx] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            salt_hashes(blocks, offset), counts_to_offsets(block_counts)[:-1]
        )
        return hashes


def split_on_whitespace(texts: pa.Array) -> WordSpans:
    """Split texts on whitespace, preserving case and punctuation."""
    return _split(texts, PUNCTUATION)


def split_normalized_words(texts: pa.Array) -> WordSpans:
    """Split texts into lowercase runs of letters and digits."""
    return _split(pc.utf8_lower(texts), DIGIT)


def _split(texts: pa.Array, min_class: int) -> WordSpans:
    terminated = pc.binary_join_element_wise(
        texts, pa.scalar("", texts.type), pa.scalar("\n", texts.type)
    )
    data, text_offsets = from_binary_array(terminated)
    classes = character_classes(data)
    starts, ends = (
        np.flatnonzero(np.diff(classes >= min_class, prepend=False))
        .reshape(-1, 2)
        .T.copy()
    )
    return WordSpans(data, classes, starts, ends, np.searchsorted(starts, text_offsets))


def shingles(
    hashes: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each shingle of ``width`` consecutive words, and the shingle count per text.

    A text with fewer than ``width`` words produces one shingle, and a text with no words produces none.
    """
    starts = counts_to_offsets(counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], counts)] = hashes
    factors = salt_hashes(np.zeros(width, np.uint64), np.arange(width)) | 1
    sums = sum(
        padded[shift : shift + starts[-1]] * factor
        for shift, factor in enumerate(factors)
    )
    shingle_counts = np.maximum(counts - width + 1, counts > 0)
    return mix64(sums[concat_ranges(starts[:-1], shingle_counts)]), shingle_counts
