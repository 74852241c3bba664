"""Near-duplicate detection using DartMinHash signatures of word shingles.

Similarity is the weighted Jaccard similarity of shingle counts. Text is lowercased and split on whitespace. Documents
with identical shingles collapse into one graph node, so exact duplicates add no further cost. Nodes that match on a
signature band share an LSH bucket, within which every link is verified against the exact similarity.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import dart_minhash
from tidemark.llm.arrays import (
    counts_to_offsets,
    segment_sums,
    salt_hashes,
    to_binary_array,
    to_list_array,
)
from tidemark.llm.bucket_links import SimilarityConfig, find_verified_links
from tidemark.llm.components import connected_components
from tidemark.llm.joins import lookup_join
from tidemark.llm.shingle_sets import count_shingles
from tidemark.llm.text import map_texts, sanitize_text
from tidemark.session import materialize

_SKETCH_SCHEMA = "fingerprint binary, shingles long, bands array<long>"


def find_duplicate_classes(
    docs_df: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id in its connected component of near duplicates.

    Texts are never truncated, and the similarity threshold is inclusive. A text shorter than a shingle counts as one
    shingle. Null, empty and blank texts form a single class. Duplicate rows each produce an output row, and different
    texts whose smallest id is the same are treated as linked. Rows with a null id are excluded from matching and get a
    null class. Empty input returns no rows. Other columns are ignored.
    """
    texts_df = docs_df.select(
        F.col(id_col).cast("long").alias("node"), sanitize_text(text_col).alias("text")
    )
    sketch = map_texts(lambda batch: _sketch(batch, config), _SKETCH_SCHEMA, "text")
    sketches_df = materialize(
        texts_df.select(F.col("node").alias("doc_id"), sketch.alias("of")).select(
            "doc_id", "of.*"
        )
    )
    node_aggs = [
        F.min("doc_id").alias("node"),
        F.first("shingles").alias("shingles"),
        F.first("bands").alias("bands"),
    ]
    nodes_df = materialize(
        sketches_df.dropna()
        .groupBy("fingerprint")
        .agg(*node_aggs, F.count("*").alias("copies"))
    )

    buckets_df = nodes_df.select(
        F.explode("bands").alias("bucket"),
        "node",
        config.load(F.col("shingles")).alias("load"),
    )
    components_df = connected_components(
        find_verified_links(buckets_df, texts_df, config)
    )
    exact_duplicates_df = nodes_df.where("copies > 1").select("fingerprint", "node")
    doc_nodes_df = lookup_join(
        sketches_df.select("doc_id", "fingerprint"),
        exact_duplicates_df,
        "fingerprint",
        "left",
    )
    doc_nodes_df = doc_nodes_df.select(
        "doc_id",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("node", "doc_id")).alias("node"),
    )
    return lookup_join(doc_nodes_df, components_df, "node", "left").select(
        "doc_id", F.coalesce("root", "node").alias("class_id")
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate class, with all its columns.

    Rows with the same id and text are deduplicated to one. Rows with a null id are always kept.
    """
    classes_df = find_duplicate_classes(docs_df, config, id_col, text_col).dropna()
    keep_flags_df = classes_df.groupBy("doc_id").agg(
        F.expr("bool_or(doc_id = class_id) AS stays"), F.count("*").alias("rows")
    )
    keep_flags_df = materialize(
        keep_flags_df.where("NOT stays OR rows > 1").drop("rows")
    )
    rows_df = docs_df.select(
        F.struct("*").alias("row"), F.col(id_col).cast("long").alias("doc_id")
    )
    rows_df = lookup_join(rows_df, keep_flags_df, "doc_id", "left")
    unique_df = rows_df.where("stays IS NULL").select("row.*")
    if keep_flags_df.where("stays").isEmpty():
        return unique_df
    return unique_df.union(
        rows_df.where("stays").select("row.*").dropDuplicates([id_col, text_col])
    )


def _sketch(texts: pa.Array, config: SimilarityConfig) -> pa.StructArray:
    """Compute each text's 128-bit shingle fingerprint, shingle count and LSH bucket keys (one per band)."""
    shingle_hashes, weights, counts = count_shingles(texts, config.shingle_words)
    offsets = counts_to_offsets(counts)
    row_offsets = np.arange(len(texts) + 1)
    fingerprint_halves = [
        segment_sums(salt_hashes(shingle_hashes, 2 * weights + half), offsets)
        for half in range(2)
    ]
    signatures = dart_minhash.compute_signatures(
        shingle_hashes, weights, counts, config.bands * config.band_rows
    )
    bucket_keys = signatures.reshape(-1, config.band_rows).sum(axis=1).view(np.int64)
    return pa.StructArray.from_arrays(
        [
            to_binary_array(
                np.column_stack(fingerprint_halves).ravel(), 2 * row_offsets
            ),
            segment_sums(weights, offsets),
            to_list_array(bucket_keys, config.bands * row_offsets),
        ],
        ["fingerprint", "shingles", "bands"],
    )
