"""Size-bounded stratified sampling for classifier training."""

from collections import Counter
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import sanitize_text
from tidemark.session import create_local_df

_MAX_CLASSES = 10_000


@dataclass(frozen=True)
class SampleLimits:
    """The maximum row count and total text bytes of a training sample. Texts are never truncated."""

    rows: int = 6_000
    text_bytes: int = 24 << 20


@dataclass(frozen=True)
class Sample:
    """Distinct texts in seeded random order. Each weight is the number of rows in its class that the text represents."""

    texts: pa.Array
    labels: list
    weights: np.ndarray


def text_fingerprint_columns(text: Column | str) -> list[Column]:
    """Return the ``text_hash`` and ``text_bytes`` columns used in place of the full text during sampling."""
    return [
        F.xxhash64(sanitize_text(text)).alias("text_hash"),
        F.octet_length(sanitize_text(text)).alias("text_bytes"),
    ]


def draw_balanced_sample(
    labelled_df: DataFrame,
    docs: DataFrame,
    text: str,
    limits: SampleLimits,
    stratify_by: Column | None = None,
    seed: int = 0,
) -> Sample:
    """Draw a class-balanced sample, as far as class sizes allow. The result is independent of partitioning.

    ``labelled_df`` is a materialized DataFrame with a ``label`` and the ``text_fingerprint_columns`` for rows of
    ``docs``. Classes are defined by ``stratify_by``, which defaults to the label. Null labels and empty texts are
    excluded, and only the sampled texts are fetched from ``docs``.
    """
    spark = docs.sparkSession
    eligible_df = labelled_df.where(
        F.col("label").isNotNull() & F.col("text_bytes").between(1, limits.text_bytes)
    )
    eligible_df = eligible_df.withColumn(
        "stratum", F.col("label") if stratify_by is None else stratify_by
    )
    class_counts = dict(
        eligible_df.groupBy("stratum")
        .count()
        .orderBy("stratum")
        .limit(_MAX_CLASSES + 1)
        .collect()
    )
    if len(class_counts) > _MAX_CLASSES:
        raise ValueError(f"The labels have more than {_MAX_CLASSES} classes.")
    if not class_counts:
        return Sample(pa.array([], pa.string()), [], np.zeros(0))

    # A uniform value times the class size approximates the text's rank in a random permutation of its class.
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text_hash"), 11) / float(
        1 << 53
    )
    approx_rank = (
        uniform
        * F.create_map(*map(F.lit, chain.from_iterable(class_counts.items())))[
            F.col("stratum")
        ]
    )
    candidates_df = eligible_df.select(
        approx_rank.alias("place"), "text_hash", "label", "stratum", "text_bytes"
    )
    candidates_df = candidates_df.where(F.col("place") <= 2 * limits.rows).distinct()
    sampled_rows = []
    remaining_bytes = limits.text_bytes
    for row in (
        candidates_df.orderBy("place", "text_hash", "label")
        .limit(limits.rows)
        .collect()
    ):
        if row.text_bytes <= remaining_bytes:
            sampled_rows.append(row)
            remaining_bytes -= row.text_bytes

    hashes_df = F.broadcast(
        create_local_df(
            spark, [(row.text_hash,) for row in sampled_rows], "text_hash long"
        )
    )
    matched_df = docs.select(
        text_fingerprint_columns(text)[0], sanitize_text(text).alias("text")
    ).join(hashes_df, "text_hash", "semi")
    text_table = matched_df.distinct().toArrow()
    index_by_hash = {
        text_hash: idx
        for idx, text_hash in enumerate(text_table["text_hash"].to_pylist())
    }
    sampled_counts = Counter(row.stratum for row in sampled_rows)
    return Sample(
        text_table["text"]
        .take([index_by_hash[row.text_hash] for row in sampled_rows])
        .combine_chunks(),
        [row.label for row in sampled_rows],
        np.array(
            [
                class_counts[row.stratum] / sampled_counts[row.stratum]
                for row in sampled_rows
            ]
        ),
    )
