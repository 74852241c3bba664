"""Test DartMinHash against weighted Jaccard similarity, and duplicate classes against all-pairs comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.llm.made_up import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    sample,
    generate_words,
)
from tidemark.llm import bucket_links, queries
from tidemark.llm.components import connected_components
from tidemark.llm.dart_minhash import compute_signatures
from tidemark.llm.joins import BROADCAST_BYTES_SETTING
from tidemark.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_classes,
)
from tidemark.session import create_local_df


def brute_force_duplicate_classes(rows) -> dict[int, int]:
    shingle_counts = {}
    inverted_index = defaultdict(list)
    for doc_id, text in rows:
        words = text.lower().split()
        shingle_counts[doc_id] = Counter(
            tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))
        )
        for shingle in shingle_counts[doc_id]:
            inverted_index[shingle].append(doc_id)
    classes = {doc_id: {doc_id} for doc_id in shingle_counts}
    for left, right in {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }:
        if (
            right not in classes[left]
            and (shingle_counts[left] & shingle_counts[right]).total()
            / (shingle_counts[left] | shingle_counts[right]).total()
            >= 0.8
        ):
            merged = classes[left] | classes[right]
            classes |= dict.fromkeys(merged, merged)
    return {doc_id: min(members) for doc_id, members in classes.items()}


def edited(words: list[str], seed: int, num_edits: int) -> str:
    positions = random.Random(seed).sample(range(len(words)), num_edits)
    return " ".join(
        f"edit{seed}" if i in positions else word for i, word in enumerate(words)
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("elements", "scale"), [(3, 0.01), (3, 900.0), (400, 1.0), (400, 30.0)]
)
def test_signature_match_rate_approximates_weighted_jaccard(elements, scale):
    rng = np.random.default_rng(elements)
    keys = rng.integers(0, 2**63, elements).astype(np.uint64)
    weights = scale * rng.random((2, elements))
    signature_a, signature_b = compute_signatures(
        np.tile(keys, 2), weights.ravel(), np.array([elements, elements]), 4096
    )
    assert np.mean(signature_a == signature_b) == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )
    assert signature_a.all()
    assert list(signature_a) == list(
        compute_signatures(keys[::-1], weights[0, ::-1], np.array([0, elements]), 4096)[
            1
        ]
    )


@pytest.mark.side_by_side
def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(10, 50), 40)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, leaf) for leaf in range(100, 400)),
        (5, 5),
    ]
    expected = dict.fromkeys(range(11, 50), 10) | dict.fromkeys(
        [*range(101, 400), 999], 100
    )
    assert (
        dict(
            connected_components(
                create_local_df(spark, edges, "a long, b long")
            ).collect()
        )
        == expected
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("similarity", "broadcast_bytes"),
    [(SimilarityConfig(), 1 << 20), (SimilarityConfig(block_nodes=16), 0)],
)
def test_classes_match_brute_force_regardless_of_block_size(
    spark, similarity, broadcast_bytes
):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, broadcast_bytes)
    edited_copies = [
        edited(generate_words(1, 120), seed, seed % 5) for seed in range(90)
    ]
    shared_passage = [
        f"{generate_text(2, 70)} {generate_text(100 + seed // 2, 25)} {seed}"
        for seed in range(60)
    ]
    sliding_windows = [
        " ".join(generate_words(3, 300)[start : start + 100])
        for start in range(0, 64, 8)
    ]
    texts = (
        edited_copies
        + shared_passage
        + sliding_windows
        + [generate_text(seed, 50) for seed in range(200, 230)]
    )
    rows = list(
        zip(random.Random(0).sample(range(1000), len(texts)), texts, strict=True)
    )
    expected = brute_force_duplicate_classes(rows)
    assert 50 < len(set(expected.values())) < 150
    assert (
        dict(find_duplicate_classes(documents(session, rows), similarity).collect())
        == expected
    )


def test_shared_passage_does_not_cause_all_pairs_block_comparison(spark, monkeypatch):
    rows = [
        (
            doc_id,
            f"{generate_text(1, 100)} {generate_text(doc_id // 2 + 9, 18 + doc_id // 2 % 20, 'bb')} {doc_id}",
        )
        for doc_id in range(600)
    ]
    replication_factors = []
    original_compare = bucket_links._compare

    def compare_spy(tiled_df, *args):
        replication_factors.append(
            tiled_df.selectExpr("avg(size(tiles))").first()[0] or 0
        )
        return original_compare(tiled_df, *args)

    monkeypatch.setattr(bucket_links, "_compare", compare_spy)
    classes_df = find_duplicate_classes(
        documents(spark, rows), SimilarityConfig(block_nodes=32)
    )
    assert dict(classes_df.collect()) == {
        doc_id: doc_id - doc_id % 2 for doc_id in range(600)
    }
    assert len(replication_factors) == 3 and max(replication_factors) < 1.5


@pytest.mark.side_by_side
def test_threshold_is_inclusive_and_shingles_are_weighted_by_count(spark):
    texts = [
        generate_text(1, 14),
        generate_text(1, 12),
        generate_text(2, 14),
        generate_text(2, 11),
        "ka lo " * 50,
        "ka lo " * 20,
    ]
    texts += ["Mi  RU", "mi ru", "ru mi"]
    classes_df = find_duplicate_classes(documents(spark, list(enumerate(texts))))
    assert [class_id for _, class_id in collect_sorted_rows(classes_df)] == [
        0,
        0,
        2,
        3,
        4,
        5,
        6,
        6,
        8,
    ]


@pytest.mark.side_by_side
def test_assigns_expected_classes_to_edge_case_rows(spark):
    classes_df = find_duplicate_classes(
        documents(
            spark, [*make_edge_case_rows(), (9, f"{make_edge_case_rows()[3][1]} more")]
        )
    )
    assert collect_sorted_rows(classes_df) == [
        (-1, -3),
        (-2, -3),
        (-3, -3),
        (-4, -4),
        (-5, -5),
        (-5, -5),
        (9, -4),
        (None, None),
    ]


@pytest.mark.side_by_side
def test_deduplication_keeps_one_document_per_class_with_all_columns(spark):
    duplicates = [
        (doc_id, edited(generate_words(4, 200), doc_id % 3, 1)) for doc_id in range(500)
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, make_edge_case_rows() + duplicates)
    )
    _, _, blank_row, long_row, repeated_row, _, null_id_row = make_edge_case_rows()
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        documents(
            spark, [blank_row, long_row, repeated_row, null_id_row, duplicates[0]]
        )
    )


@pytest.mark.side_by_side
def test_empty_input_returns_empty_output(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.side_by_side
def test_near_duplicate_classes_query_matches_brute_force(spark, medium_tables):
    expected = brute_force_duplicate_classes(
        sample(medium_tables)[["doc_id", "text"]].itertuples(index=False)
    )
    assert (
        dict(
            queries.near_duplicate_classes(spark, medium_tables)
            .select("doc_id", "class_id")
            .collect()
        )
        == expected
    )
