"""Tests for block-max WAND against exhaustive scoring, and for detecting injected leaks of synthetic benchmark items."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    sample,
    add_conflicting_columns,
    generate_words,
)
from tidemark.llm import queries
from tidemark.llm.bm25 import SCORE_SCALE, BlockMaxIndex, bm25_postings
from tidemark.llm.decontamination import (
    LeakCriteria,
    prepare_benchmark_items,
    drop_contaminated,
    find_leaks,
    build_leak_detectors,
)
from tidemark.session import create_local_df

BENCHMARK_ITEMS = {
    n: generate_words(500 + n, length)
    for n, length in enumerate([6, 20, 40, 64, 200, *[30] * 20])
}


def items(spark, extra_rows=()):
    rows = [
        *((item_id, " ".join(words)) for item_id, words in BENCHMARK_ITEMS.items()),
        *extra_rows,
    ]
    return prepare_benchmark_items(
        add_conflicting_columns(
            create_local_df(spark, rows, "item_id long, text string")
        )
    )


@settings(deadline=None)
@given(st.integers(0, 10**6), st.floats(0.05, 1), st.integers(1, 9))
def test_wand_retrieval_matches_exhaustive_scoring(seed, threshold, block_size):
    rng = np.random.default_rng(seed)
    impacts = rng.integers(1, SCORE_SCALE // 4, (60, 30)) * (
        rng.random((60, 30)) < np.linspace(0.02, 0.9, 30)
    )
    entry_ids, term_ids = np.nonzero(impacts)
    index = BlockMaxIndex(
        pa.table(
            {
                "entry": entry_ids,
                "term": term_ids,
                "impact": impacts[entry_ids, term_ids],
            }
        ),
        block_size,
    )
    query_terms = [rng.integers(0, 35, length) for length in rng.integers(0, 25, 12)]
    scores = np.array(
        [
            impacts[:, np.intersect1d(terms, range(30))].sum(axis=1)
            for terms in query_terms
        ]
    )
    query_ids, retrieved_ids, normalised_scores = index.retrieve(
        np.concatenate(query_terms), np.array([*map(len, query_terms)]), threshold
    )
    assert sorted(zip(query_ids, retrieved_ids, strict=True)) == [
        *map(tuple, np.argwhere(scores >= round(threshold * SCORE_SCALE)))
    ]
    np.testing.assert_allclose(
        normalised_scores, np.minimum(scores[query_ids, retrieved_ids] / SCORE_SCALE, 1)
    )


@pytest.mark.side_by_side
def test_impacts_are_normalised_bm25_term_scores(spark):
    postings = bm25_postings(
        create_local_df(
            spark, [(0, [1, 1, 2]), (1, [2])], "entry long, terms array<long>"
        )
    )
    rare_score = math.log(2) * 2 * 2.2 / (2 + 1.65)
    common_score = math.log(1.2) * 2.2 / (1 + 1.65)
    expected = {
        (0, 1): rare_score / (rare_score + common_score),
        (0, 2): common_score / (rare_score + common_score),
        (1, 2): 1,
    }
    assert {
        (row.entry, row.term): row.impact / SCORE_SCALE for row in postings.collect()
    } == pytest.approx(expected)


@pytest.mark.side_by_side
@pytest.mark.parametrize("rule", [LeakCriteria(), LeakCriteria(index_words=400)])
def test_detects_exact_copy_across_passage_boundaries(spark, rule):
    injected_leaks = {
        100 * item_id + offset: item_id for item_id in range(5) for offset in range(70)
    }
    rows = [
        (
            doc_id,
            " ".join(
                [
                    *generate_words(doc_id, doc_id % 100),
                    *BENCHMARK_ITEMS[item_id],
                    *generate_words(doc_id, 30, "bb"),
                ]
            ),
        )
        for doc_id, item_id in injected_leaks.items()
    ]
    docs = documents(spark, rows + [(-n, generate_text(n, 300)) for n in range(1, 100)])
    leaks = find_leaks(docs, items(spark), rule).collect()
    assert sorted((leak.doc_id, leak.item_id) for leak in leaks) == sorted(
        injected_leaks.items()
    )
    assert {(leak.question_overlap, leak.answer_overlap) for leak in leaks} == {(1, 1)}
    assert sorted(
        row.doc_id for row in drop_contaminated(docs, items(spark), rule).collect()
    ) == list(range(-99, 0))


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("item", "copied"),
    [
        (2, BENCHMARK_ITEMS[2][:20]),
        (3, BENCHMARK_ITEMS[3][48:]),
        (4, BENCHMARK_ITEMS[4][150:180]),
    ],
    ids=["half an item", "a lone answer", "part of a long answer"],
)
def test_detects_partial_copy_at_every_offset(spark, item, copied):
    rows = [
        (
            offset,
            " ".join([*["before"] * offset, *copied, *["after"] * (offset % 3 * 400)]),
        )
        for offset in range(1300)
    ]
    docs = documents(spark, rows)
    leaks = find_leaks(docs, items(spark)).collect()
    assert (
        len(leaks)
        == len({leak.doc_id for leak in leaks if leak.item_id == item})
        == len(rows)
    )
    assert len({leak[1:] for leak in leaks}) == 1
    assert drop_contaminated(docs, items(spark)).isEmpty()


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "rule",
    [
        LeakCriteria(passage_words=4),
        LeakCriteria(passage_words=2, run_words=2, min_words=5),
    ],
)
def test_search_matches_exhaustive_window_verification_on_scattered_fragments(
    spark, rule
):
    rng = np.random.default_rng(0)
    qa_lengths = [(1, 0), (0, 3), (5, 1), (3, 2), (12, 3), (20, 8), (8, 22)]
    qa_pairs = [
        [[f"w{word_id}" for word_id in rng.integers(0, 30, length)] for length in pair]
        for pair in qa_lengths
    ]
    qa_pairs.append([["la", "di"] * 10, ["la"] * 5])
    rows = [(item_id, *map(" ".join, pair)) for item_id, pair in enumerate(qa_pairs)]
    benchmark_df = create_local_df(
        spark, rows, "item_id long, text string, answer string"
    )
    (detector,) = build_leak_detectors(
        prepare_benchmark_items(benchmark_df, answer="answer"), rule
    )
    for question, answer in qa_pairs * 12:
        words, expected = [], {}
        for fragment_start in rng.integers(0, len(question + answer), 14):
            words += ["gap"] * rng.integers(0, 16) + (question + answer)[
                fragment_start : fragment_start + rng.integers(1, 12)
            ]
        for item_id, pair in enumerate(qa_pairs):
            window_size = 2 * sum(map(len, pair)) + 3 * rule.passage_words
            if overlaps := [
                *filter(
                    None,
                    (
                        detector._verify(*pair, words[start : start + window_size])
                        for start in range(len(words))
                    ),
                )
            ]:
                expected[item_id] = max(map(sum, overlaps))
        (leaks,) = detector.search(pa.array([" ".join(words)])).to_pylist()
        assert {
            leak["item_id"]: leak["question_overlap"] + leak["answer_overlap"]
            for leak in leaks
        } == expected


@pytest.mark.side_by_side
def test_verification_accepts_edited_copies_and_rejects_vocabulary_only_overlap(spark):
    item_words = BENCHMARK_ITEMS[2]
    texts = [
        ",\n".join(item_words).upper(),
        " ".join([*item_words[:20], "edited", *item_words[21:]]),
        " ".join(item_words[:30]),
    ]
    texts += [" ".join(sorted(item_words)), " ".join(item_words[:10])]
    leaks = find_leaks(documents(spark, list(enumerate(texts))), items(spark)).collect()
    assert sorted((leak.doc_id, leak.answer_overlap) for leak in leaks) == [
        (0, 1),
        (1, 1),
        (2, 0),
    ]


@pytest.mark.side_by_side
def test_flags_short_question_only_when_answer_is_present(spark):
    question = "Which river feeds Lake Ombrath?"
    benchmark_df = create_local_df(
        spark, [(1, question, "Velsu")], "id long, asked string, answered string"
    )
    docs = documents(spark, [(1, f"{question} Answer: the Velsu."), (2, question)])
    assert [
        leak.doc_id
        for leak in find_leaks(
            docs, prepare_benchmark_items(benchmark_df, "id", "asked", "answered")
        ).collect()
    ] == [1]


@pytest.mark.side_by_side
def test_handles_edge_case_documents_and_items(spark):
    leaked_text = " ".join(BENCHMARK_ITEMS[1])
    edge_case_items = items(
        spark,
        [
            (1, leaked_text),
            (70, leaked_text),
            (None, leaked_text),
            (71, None),
            (72, ""),
            (73, "?!"),
        ],
    )
    docs = documents(
        spark,
        [
            *make_edge_case_rows(),
            (1, f"{generate_text(1, 200_000)} {leaked_text}"),
            (None, leaked_text),
        ],
    )
    leaks_df = find_leaks(docs, edge_case_items).select("doc_id", "item_id")
    assert collect_sorted_rows(leaks_df) == [
        (doc_id, item_id) for doc_id in (1, None) for item_id in (1, 70, None)
    ]
    assert collect_sorted_rows(
        drop_contaminated(docs, edge_case_items)
    ) == collect_sorted_rows(documents(spark, make_edge_case_rows()))


@pytest.mark.side_by_side
def test_empty_tables_produce_no_leaks(spark):
    assert find_leaks(documents(spark, []), items(spark)).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, [(1, "ka lo")]), items(spark).limit(0)
        ).count()
        == 1
    )


@pytest.mark.side_by_side
def test_leaks_query_flags_documents_containing_benchmark_items(spark, medium_tables):
    benchmark_texts = sample(medium_tables, "benchmark").text
    expected = {
        row.doc_id: any(item_text in row.text for item_text in benchmark_texts)
        for row in sample(medium_tables).itertuples()
    }
    assert any(expected.values())
    assert (
        dict(
            queries.benchmark_leaks(spark, medium_tables)
            .select("doc_id", "contaminated")
            .collect()
        )
        == expected
    )
