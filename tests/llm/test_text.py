"""Tests for word splitting and hashing, salted lookup joins and training data sampling."""

import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import get_executed_plan
from tests.llm.made_up import documents, generate_text, collect_sorted_rows
from tidemark.llm.joins import BROADCAST_BYTES_SETTING, lookup_join
from tidemark.llm.sampling import (
    SampleLimits,
    draw_balanced_sample,
    text_fingerprint_columns,
)
from tidemark.llm.text import (
    WordSpans,
    map_texts,
    split_normalized_words,
    shingles,
    split_on_whitespace,
)


def decode_words(spans: WordSpans) -> list[list[str]]:
    words = [
        spans.data[start:end].tobytes().decode()
        for start, end in zip(spans.starts, spans.ends, strict=True)
    ]
    return [
        words[start:end]
        for start, end in zip(spans.offsets, spans.offsets[1:], strict=False)
    ]


@settings(deadline=None)
@given(st.lists(st.text(), min_size=1))
def test_splits_on_any_whitespace(texts):
    assert decode_words(split_on_whitespace(pa.array(texts))) == [
        text.split() for text in texts
    ]


@settings(deadline=None)
@given(st.lists(st.text("aB9éЖ語 ,.—“\n"), min_size=1))
def test_normalized_words_are_lowercase_alphanumeric(texts):
    assert decode_words(split_normalized_words(pa.array(texts))) == [
        re.findall(r"\w+", text.lower()) for text in texts
    ]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.text("ab", min_size=1, max_size=20), max_size=9), min_size=1),
    st.integers(1, 3),
)
def test_shingle_hashes_match_iff_shingles_are_equal(texts, width):
    words = split_on_whitespace(pa.array(map(" ".join, texts), pa.string()))
    hashes, _ = shingles(words.hashes(), words.counts, width)
    expected_shingles = [
        tuple(text[i : i + width])
        for text in texts
        if text
        for i in range(max(1, len(text) - width + 1))
    ]
    assert (
        len(set(hashes))
        == len(set(expected_shingles))
        == len(set(zip(hashes, expected_shingles, strict=True)))
    )


@pytest.mark.side_by_side
def test_handles_invalid_utf8(spark):
    # Synthetic input that is deliberately not valid UTF-8.
    malformed_df = spark.range(1).select(
        F.unhex(F.lit("61FF2062")).cast("string").alias("text")
    )
    assert (
        malformed_df.select(
            map_texts(
                lambda texts: pa.array(split_normalized_words(texts).counts),
                "long",
                "text",
            )
        ).first()[0]
        == 2
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_lookup_join_salts_hot_key_when_table_is_too_large_to_broadcast(spark, how):
    session = spark.newSession()
    for name, value in {
        BROADCAST_BYTES_SETTING: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }.items():
        session.conf.set(name, value)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_df = session.range(0, 3000, numPartitions=8).selectExpr(
        "id AS salt", "if(id % 3 = 0, 0, nullif(id, 7)) AS key"
    )
    lookup_df = session.range(2000).selectExpr("id AS key", "-id AS value")
    joined_df = lookup_join(skewed_df, lookup_df, "key", how)
    assert "SortMergeJoin" in get_executed_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )
    assert (
        len(
            {
                row.task
                for row in joined_df.withColumn(
                    "task", F.spark_partition_id()
                ).collect()
                if row.key == 0
            }
        )
        > 2
    )


@pytest.mark.side_by_side
def test_sample_respects_limits_and_balances_classes(spark):
    docs_df = documents(
        spark,
        [
            (n, generate_text(n % 500, 10), "rare" if n % 500 < 20 else "common")
            for n in range(1000)
        ],
    )
    labelled_df = docs_df.select(
        F.col("lang").alias("label"), *text_fingerprint_columns("text")
    )
    row_limited_sample = draw_balanced_sample(
        labelled_df, docs_df, "text", SampleLimits(rows=100)
    )
    assert Counter(row_limited_sample.labels) == {"rare": 20, "common": 80}
    assert row_limited_sample.weights.sum() == pytest.approx(1000)
    assert (
        row_limited_sample.texts
        == draw_balanced_sample(
            labelled_df.repartition(5), docs_df, "text", SampleLimits(rows=100)
        ).texts
    )
    byte_limited_sample = draw_balanced_sample(
        labelled_df, docs_df, "text", SampleLimits(text_bytes=1000)
    )
    assert 900 < sum(len(text.as_py()) for text in byte_limited_sample.texts) <= 1000
