"""Store a corpus as a single stream of Huffman-coded token ids, ordered by document id.

A token file directory holds three Parquet tables, so it works on any file system and tolerates task retries:

- ``frames``: the stream. A frame holds whole, consecutive documents: their ``doc_ids`` and ``lengths``, the encoded
  ``payload``, and ``checkpoints``, the bit offsets of its blocks. Each block can be decoded independently.
- ``files``: the stream offset at which each frame file starts.
- ``code``: the block size and the code length of each id, which define the canonical code. It is written last.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.arrays import (
    chunks,
    from_binary_array,
    counts_to_offsets,
    to_binary_array,
    to_list_array,
)
from tidemark.llm.huffman import HuffmanCode, code_lengths
from tidemark.llm.joins import lookup_join
from tidemark.llm.text import iter_text_chunks, sanitize_text
from tidemark.llm.tokenizing import TextEncoder, supports_wordwise_encoding
from tidemark.session import create_local_df, materialize, temporary_tables

_FRAME_SCHEMA = "offset long, n_tokens long, doc_ids array<long>, lengths array<long>, checkpoints array<long>, payload binary"
# Larger batches have a higher share of duplicate words, which only need to be encoded once.
_TEXT_BYTES_PER_BATCH = 48 << 20
_ROW_GROUP_BYTES = 16 << 20


@dataclass(frozen=True)
class TokenFileLayout:
    """Maximum code length in bits, token ids per block, and approximate token ids per frame and per file."""

    max_bits: int = 18
    block_ids: int = 128
    frame_ids: int = 1 << 18
    file_ids: int = 1 << 24


@temporary_tables()
def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 0,
    layout: TokenFileLayout = TokenFileLayout(),
    key: str = "doc_id",
    text: str = "text",
) -> None:
    """Tokenize each full text once, append ``end_id``, and write the ids Huffman-coded by corpus-wide frequency.

    A null or empty text produces only ``end_id``, and a document longer than a frame gets its own frame. Null keys sort
    first. Duplicate rows are all written; rows that share a key are ordered deterministically by their token ids.
    Empty input produces files with no documents. Other columns are ignored. ``path`` must not already hold token files.
    """
    spark = docs.sparkSession
    tokenizer = Tokenizer.from_file(tokenizer_file)
    vocab_size = max(end_id, *tokenizer.get_vocab().values()) + 1
    dtype = "<u2" if vocab_size <= 1 << 16 else "<u4"
    texts = docs.select(
        F.col(key).cast("long").alias("doc_id"), sanitize_text(text).alias("text")
    )
    tokens = _tokenize(texts, tokenizer, end_id, vocab_size, dtype).withColumn(
        "row", F.monotonically_increasing_id()
    )
    tokens = materialize(
        tokens, {"compression": "zstd", "parquet.block.size": _ROW_GROUP_BYTES}
    )
    counts = _aggregate_token_counts(tokens, vocab_size)
    bit_lengths = code_lengths(counts, layout.max_bits)

    n_files = max(
        math.ceil(counts.sum() / layout.file_ids), spark.sparkContext.defaultParallelism
    )
    sort_keys = ["doc_id", F.xxhash64("ids"), "row"]
    sorted_docs = (
        tokens.drop("counts")
        .dropna(subset="ids")
        .repartitionByRange(n_files, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_options = {
        "compression": "none",
        "parquet.enable.dictionary": False,
        "parquet.block.size": _ROW_GROUP_BYTES,
    }
    _pack_frames(sorted_docs, bit_lengths, layout, dtype).write.options(
        **write_options
    ).parquet(f"{path}/frames")

    file_sizes = (
        _read_frames(spark, path)
        .groupBy("file")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    file_start = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    file_sizes.select("file", file_start.alias("file_start")).write.parquet(
        f"{path}/files"
    )
    header = create_local_df(
        spark,
        [(layout.block_ids, bytes(bit_lengths.tolist()))],
        "block_ids int, lengths binary",
    )
    header.write.parquet(f"{path}/code")


class TokenFileReader:
    """Reader for token files. Returns ``ids`` as little-endian unsigned 32-bit integers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.block_ids, bit_lengths = spark.read.parquet(f"{path}/code").first()
        self.code_lengths = np.frombuffer(bit_lengths, np.uint8)
        frames = lookup_join(
            _read_frames(spark, path), spark.read.parquet(f"{path}/files"), "file"
        )
        self.frames = frames.withColumn("start", F.col("file_start") + F.col("offset"))

    def documents(self) -> DataFrame:
        """Return one row per document with its ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``."""
        bit_lengths = self.code_lengths
        block_ids = self.block_ids

        def decode_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            code = HuffmanCode(bit_lengths)
            for frame in (
                frame for batch in batches for frame in batch.to_struct_array()
            ):
                ids = code.decode(
                    frame["payload"].as_py(),
                    frame["checkpoints"].values.to_numpy(),
                    block_ids,
                )
                offsets = counts_to_offsets(frame["lengths"].values.to_numpy())
                yield pa.record_batch(
                    {
                        "doc_id": frame["doc_ids"].values,
                        "start": frame["start"].as_py() + offsets[:-1],
                        "n_tokens": frame["lengths"].values,
                        "ids": to_binary_array(
                            ids.astype("<u4", order="C").ravel(), offsets
                        ),
                    }
                )

        return self.frames.mapInArrow(
            decode_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def between(self, start: int, end: int) -> DataFrame:
        """Return ids in ``[start, end)`` as slices with their own ``start``. Only overlapping blocks are decoded."""
        bit_lengths = self.code_lengths
        block_ids = self.block_ids

        def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            code = HuffmanCode(bit_lengths)
            for frame in (frame for batch in batches for frame in batch.to_pylist()):
                first = max(start - frame["start"], 0)
                last = min(end - frame["start"], frame["n_tokens"])
                checkpoints = np.array(
                    frame["checkpoints"][
                        first // block_ids : math.ceil(last / block_ids)
                    ]
                )
                ids = code.decode(frame["payload"], checkpoints, block_ids).ravel()[
                    first % block_ids :
                ][: last - first]
                yield pa.record_batch(
                    {
                        "start": [frame["start"] + first],
                        "ids": [ids.astype("<u4").tobytes()],
                    }
                )

        overlapping_frames = self.frames.where(
            f"greatest(start, {start}) < least(start + n_tokens, {end})"
        )
        return overlapping_frames.drop("doc_ids", "lengths").mapInArrow(
            decode_range, "start long, ids binary"
        )


def _read_frames(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_FRAME_SCHEMA}, file int").parquet(f"{path}/frames")


def _tokenize(
    texts: DataFrame, tokenizer: Tokenizer, end_id: int, vocab_size: int, dtype: str
) -> DataFrame:
    """Return one row of token ``ids`` per document, plus one row of token ``counts`` per task."""
    tokenizer_json = tokenizer.to_str()
    by_word = supports_wordwise_encoding(tokenizer)
    schema = pa.schema(
        {"doc_id": pa.int64(), "ids": pa.binary(), "counts": pa.list_(pa.int64())}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            encoder = encoder or TextEncoder(tokenizer_json, by_word, dtype)
            keys = batch["doc_id"]
            encoded = map(
                encoder.encode, iter_text_chunks(batch["text"], _TEXT_BYTES_PER_BATCH)
            )
            for ids, offsets in chain.from_iterable(encoded):
                ids = np.insert(ids, offsets[1:], end_id)
                counts += np.bincount(ids, minlength=vocab_size)
                doc_tokens = to_binary_array(ids, offsets + np.arange(len(offsets)))
                yield pa.record_batch(
                    [keys[: len(doc_tokens)], doc_tokens, [None] * len(doc_tokens)],
                    schema,
                )
                keys = keys[len(doc_tokens) :]
        if encoder:
            yield pa.record_batch([[None], [None], [counts]], schema)

    return texts.mapInArrow(
        tokenize_partition, "doc_id long, ids binary, counts array<long>"
    )


def _aggregate_token_counts(tokens: DataFrame, vocab_size: int) -> np.ndarray:
    """Count each token id across the corpus. At most ``vocab_size`` rows are collected to the driver."""
    totals = (
        tokens.selectExpr("posexplode(counts) AS (id, n)")
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _pack_frames(
    sorted_docs: DataFrame, bit_lengths: np.ndarray, layout: TokenFileLayout, dtype: str
) -> DataFrame:
    """Pack each partition's documents into the frames of one ``file``, each with its token ``offset`` in that file."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, offset = HuffmanCode(bit_lengths), 0
        for batch in batches:
            for chunk in chunks(
                from_binary_array(batch["ids"], dtype)[1], layout.frame_ids
            ):
                ids, offsets = from_binary_array(batch["ids"][chunk], dtype)
                payload, checkpoints = code.encode(ids, layout.block_ids)
                list_cols = {
                    "doc_ids": batch["doc_id"][chunk],
                    "lengths": np.diff(offsets),
                    "checkpoints": checkpoints,
                }
                list_cols = {
                    name: to_list_array(values, np.array([0, len(values)]))
                    for name, values in list_cols.items()
                }
                yield pa.record_batch(
                    {
                        "offset": [offset],
                        "n_tokens": [len(ids)],
                        **list_cols,
                        "payload": [payload],
                    }
                )
                offset += len(ids)

    return sorted_docs.mapInArrow(pack_partition, _FRAME_SCHEMA).withColumn(
        "file", F.spark_partition_id()
    )
