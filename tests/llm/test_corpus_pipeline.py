"""End-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.made_up import (
    documents,
    make_edge_case_rows,
    generate_text,
    generate_words,
)
from tidemark.session import create_local_df

pytestmark = pytest.mark.side_by_side

# Synthetic benchmark item.
BENCHMARK_ITEM = generate_text(800, 30)


def write_input_folder(spark, tmp_path, rows: list[tuple]) -> str:
    data_dir = str(tmp_path)
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    create_local_df(
        spark, [(0, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return data_dir


def test_applies_all_stages(spark, tmp_path):
    clean_rows = [(n, generate_text(n, 100), "aa", "ab"[n % 2]) for n in range(70)]
    junk_texts = ["### ".join(generate_words(n, 80)) for n in range(91, 99)]
    texts_to_drop = [
        generate_text(0, 100),
        f"{generate_text(2, 100)} end",
        f"{generate_text(90, 50)} {BENCHMARK_ITEM}",
        *junk_texts,
    ]
    data_dir = write_input_folder(
        spark,
        tmp_path,
        clean_rows
        + [(100 + n, text, "aa", "a") for n, text in enumerate(texts_to_drop)],
    )
    result = corpus_pipeline.run(spark, data_dir)
    assert result.columns == [*documents(spark, []).columns, "shard"]
    rows = result.collect()
    assert set(range(0, 70, 2)) <= {row.doc_id for row in rows} <= set(range(70))
    assert Counter(row.source for row in rows) == {"a": 50, "b": 20}


def test_handles_edge_case_rows(spark, tmp_path):
    result = corpus_pipeline.run(
        spark, write_input_folder(spark, tmp_path, make_edge_case_rows())
    )
    assert Counter(row.doc_id for row in result.collect()) == {-4: 1, -5: 1, None: 1}


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_input_folder(spark, tmp_path, [])).isEmpty()
