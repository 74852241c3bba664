"""Tests for Huffman coding, word-by-word tokenization and token file round trips."""

import os
import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.made_up import documents, make_edge_case_rows, generate_text, sample
from tidemark.llm import queries
from tidemark.llm.huffman import HuffmanCode, code_lengths
from tidemark.llm.token_files import TokenFileLayout, TokenFileReader, write_token_files
from tidemark.llm.tokenizing import TextEncoder, supports_wordwise_encoding

EDGE_CASE_FRAGMENTS = [
    *"as  \n\n\t\r'.,-9é×÷ÿªЖ語  \u0085\x00\x1c😀",
    "'s",
    "'re",
    "é",
    "<|endoftext|>",
    "word",
]


def get_tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, name: str = queries.TOKENIZER_FILE) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 0] for encoding in encodings]


@pytest.fixture(scope="module")
def encoder() -> TextEncoder:
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    assert supports_wordwise_encoding(tokenizer)
    return TextEncoder(tokenizer.to_str(), by_word=True, dtype="<u2")


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_wordwise_encoding_matches_full_text_encoding(encoder, texts):
    ((ids, offsets),) = encoder.encode(pa.array(texts))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
    ] == expected


@settings(deadline=None)
@given(st.lists(st.integers(1, 1000), min_size=1, max_size=6), st.integers(3, 4))
def test_length_limited_code_is_optimal(counts, max_bits):
    valid_lengths = [
        candidate
        for candidate in product(range(1, max_bits + 1), repeat=len(counts))
        if sum(0.5**n for n in candidate) <= 1
    ]
    lengths = code_lengths(np.array([0, *counts]), max_bits)
    assert lengths[0] == 0 and tuple(lengths[1:]) in valid_lengths
    assert lengths[1:] @ counts == (np.array(valid_lengths) @ counts).min()


def test_codes_are_canonical_and_written_msb_first():
    payload, checkpoints = HuffmanCode(np.array([3, 1, 3, 2])).encode(
        np.array([1, 3, 0, 2]), block_size=2
    )
    assert (payload, list(checkpoints)) == (bytes([0b0_10_110_11, 0b1_0000000]), [0, 3])


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 39), min_size=1, max_size=300),
    st.integers(1, 50),
    st.integers(6, 18),
)
def test_blocks_decode_independently(symbols, block_size, max_bits):
    code = HuffmanCode(code_lengths(2 ** np.arange(40), max_bits))
    payload, checkpoints = code.encode(np.array(symbols), block_size)
    assert code.max_bits == max_bits
    assert (
        code.decode(payload, checkpoints[::-1], block_size)[::-1]
        .ravel()[: len(symbols)]
        .tolist()
        == symbols
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_edge_case_rows_round_trip_in_order(spark, tmp_path, name):
    rows = [
        *make_edge_case_rows(),
        *((n, generate_text(n, n, "bb")) for n in range(60)),
    ]
    path = str(tmp_path)
    layout = TokenFileLayout(max_bits=12, block_ids=16, frame_ids=500, file_ids=40_000)
    write_token_files(
        documents(spark, rows), path, get_tokenizer_path(name), layout=layout
    )
    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    expected = reference_token_ids([row[1] for row in rows], name)
    reader = TokenFileReader(spark, path)
    actual = reader.documents().orderBy("start").collect()
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == expected
    assert [row.doc_id for row in actual] == [row[0] for row in rows]
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(map(len, expected))
    )
    stream = np.concatenate(expected)
    assert list(reader.code_lengths) == list(
        code_lengths(np.bincount(stream, minlength=len(reader.code_lengths)), 12)
    )
    chunks = (
        reader.between(len(stream) - 2_003, len(stream) - 5).orderBy("start").collect()
    )
    assert (
        np.frombuffer(b"".join(chunk.ids for chunk in chunks), "<u4").tolist()
        == stream[-2_003:-5].tolist()
    )


@pytest.mark.side_by_side
def test_empty_input_writes_files_without_documents(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), get_tokenizer_path())
    assert TokenFileReader(spark, str(tmp_path)).documents().isEmpty()


@pytest.mark.side_by_side
def test_huffman_token_files_query_returns_document_offsets_and_checksums(
    spark, small_tables
):
    docs_pdf = sample(small_tables).sort_values("doc_id")
    token_ids = reference_token_ids(docs_pdf.text)
    checksums = [
        zlib.crc32(np.array(doc_tokens, "<u4").tobytes()) for doc_tokens in token_ids
    ]
    expected = zip(
        docs_pdf.doc_id,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        checksums,
        strict=False,
    )
    assert sorted(queries.huffman_token_files(spark, small_tables).collect()) == list(
        expected
    )
