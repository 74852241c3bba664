"""Batch tokenization that matches the ``tokenizers`` library exactly but encodes each distinct word only once."""

import os
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from tidemark.llm.arrays import (
    from_binary_array,
    counts_to_offsets,
    concat_ranges,
    to_binary_array,
    to_list_array,
)
from tidemark.llm.text import (
    SPACE,
    character_classes,
    translate_bytes,
    iter_text_chunks,
)

# An optional space followed by Latin-1 letters, which the byte-level pre-tokenizer never splits.
_SINGLE_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_ASCII_LETTERS = bytes(code < 128 and chr(code).isalpha() for code in range(256))

# Byte-level vocabularies map bytes with no visible Latin-1 character to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    code for code in range(256) if code == 0x20 or not chr(code).isprintable()
]
_BYTE_TO_UNICODE = np.array(
    [
        0x100 + _NON_PRINTABLE_BYTES.index(n) if n in _NON_PRINTABLE_BYTES else n
        for n in range(256)
    ],
    "<u2",
)
_WORD_SEPARATOR = chr(_BYTE_TO_UNICODE[0])

_WORDS_PER_CALL = 48


def supports_wordwise_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE, where a word's ids do not depend on adjacent words."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout
            or model.continuing_subword_prefix
            or model.end_of_word_suffix
            or model.ignore_merges
        )
        and [token for token in tokenizer.get_vocab() if _WORD_SEPARATOR in token]
        == [_WORD_SEPARATOR]
    )


class TextEncoder:
    """Per-task tokenizer. Set ``by_word`` only if ``supports_wordwise_encoding`` returns True."""

    def __init__(self, tokenizer_json: str, by_word: bool, dtype: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merger = Tokenizer(self.tokenizer.model)
        self.added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self.by_word, self.dtype = by_word, dtype

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the concatenated token ids and per-text offsets for each chunk of texts."""
        if not self.by_word:
            yield from (
                (ids, counts_to_offsets(counts))
                for ids, counts in map(self._encode_whole, iter_text_chunks(texts))
            )
            return
        segments, offsets_by_chunk = zip(
            *map(self._cut, iter_text_chunks(texts)), strict=True
        )
        dict_encoded = pa.chunked_array(segments).dictionary_encode()
        distinct_segments = (
            dict_encoded.chunk(0).dictionary
            if len(dict_encoded)
            else pa.array([], pa.string())
        )
        token_ids, starts, counts = self._encode_pieces(distinct_segments)
        indices = pa.chunked_array(
            [chunk.indices for chunk in dict_encoded.chunks], pa.int32()
        )
        for offsets in offsets_by_chunk:
            chunk_indices = indices[: offsets[-1]].to_numpy().astype(np.intp)
            indices = indices[offsets[-1] :]
            lengths = counts[chunk_indices]
            yield token_ids[
                concat_ranges(starts[chunk_indices], lengths)
            ], counts_to_offsets(lengths)[offsets]

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at guaranteed pre-tokenizer boundaries and return the segments with per-text offsets.

        Boundaries fall before a space or line feed that follows non-whitespace, after a lone line feed, and before
        non-letter ASCII that follows a Latin-1 letter. A text that contains a special token is not split.
        """
        data, text_offsets = from_binary_array(texts)
        is_space = character_classes(data) == SPACE
        is_ascii = data < 0x80
        is_letter_end = translate_bytes(data, _ASCII_LETTERS).view(bool)
        is_letter_end[1:] |= (
            (data[:-1] == 0xC3)
            & (data[1:] != "×".encode()[1])
            & (data[1:] != "÷".encode()[1])
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
        ) & ~is_space[:-1]
        is_boundary[1:-1] |= is_boundary[:-2] & (data[:-1] == ord("\n")) & ~is_space[1:]
        is_boundary[1:-1] |= is_letter_end[:-1] & ~is_letter_end[1:] & is_ascii[1:]
        raw_bytes = data.tobytes()
        for token in (
            token for token in self.added_tokens if token.encode() in raw_bytes
        ):
            for text_idx in np.flatnonzero(pc.match_substring(texts, token)):
                is_boundary[text_offsets[text_idx] : text_offsets[text_idx + 1]] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
            boundaries, text_offsets
        )

    def _encode_pieces(
        self, segments: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all segments, with each segment's start offset and token count."""
        is_word = pc.match_substring_regex(segments, _SINGLE_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        encoded = self._encode_words(segments.filter(is_word)), self._encode_whole(
            segments.filter(~is_word)
        )
        ids, counts = map(np.concatenate, zip(*encoded, strict=True))
        positions = (
            np.where(is_word, np.cumsum(is_word), is_word.sum() + np.cumsum(~is_word))
            - 1
        )
        return ids, counts_to_offsets(counts)[positions], counts[positions]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """BPE-encode single words without pre-tokenizing, in batches delimited by a byte that never merges."""
        terminated = pc.binary_join_element_wise(words, "", "\0")
        batches = pc.binary_join(
            to_list_array(
                terminated,
                np.append(np.arange(0, len(words), _WORDS_PER_CALL), len(words)),
            ),
            "",
        )
        data, offsets = from_binary_array(batches)
        byte_level_text = _BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
        ids, _ = self._run(
            self.merger,
            [byte_level_text[start:end] for start, end in pairwise(offsets)],
        )
        is_separator = ids == self.merger.token_to_id(_WORD_SEPARATOR)
        return ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._run(self.tokenizer, texts.to_pylist())

    def _run(
        self, tokenizer: Tokenizer, texts: list[str]
    ) -> tuple[np.ndarray, np.ndarray]:
        counts: list[int] = []

        def encode_text(text: str) -> list[int]:
            ids = tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            counts.append(len(ids))
            return ids

        return np.fromiter(
            chain.from_iterable(map(encode_text, texts)), self.dtype
        ), np.array(counts, np.int64)
