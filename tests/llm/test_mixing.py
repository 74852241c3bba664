"""Tests for source mixing, with Sainte-Laguë quotas checked against sequential block allocation."""

from collections import Counter
from dataclasses import replace

import pytest

from tests.helpers import assert_tables_equal, get_executed_plan, run_sql
from tests.llm.made_up import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
)
from tidemark.llm import queries, queries_sql
from tidemark.llm.mixing import (
    MixConfig,
    compute_capped_targets,
    mix_sources,
    named_weights,
    compute_shard_quotas,
    word_count,
)
from tidemark.session import create_local_df

pytestmark = pytest.mark.side_by_side

RECIPE = MixConfig(
    named_weights({"web": 1, "books": 6, None: 2}), block_tokens=8, shard_blocks=25
)
ROWS = [
    (
        n,
        generate_text(n, n % 70),
        "aa",
        "books" if n % 10 == 1 else None if n % 10 == 2 else "web",
    )
    for n in range(200)
]


@pytest.mark.parametrize(
    "targets",
    [[530.0, 240.0, 230.0], [400.0] * 4, [9000.0, 3.0, 5.0, 17.5, 300.0, 300.0, 41.0]],
)
def test_quotas_match_highest_quotient_allocation(spark, targets):
    allocated, expected = Counter(), Counter()
    for block in range(round(sum(targets) / RECIPE.block_tokens)):
        source = max(
            range(len(targets)),
            key=lambda source: targets[source] / (2 * allocated[source] + 1),
        )
        allocated[source] += 1
        expected[block // RECIPE.shard_blocks, source] += 1
    rows = [(source, target, sum(targets), 1) for source, target in enumerate(targets)]
    quotas_df = compute_shard_quotas(
        create_local_df(
            spark, rows, "source int, target double, total double, stretch long"
        ),
        RECIPE,
    )
    assert {
        (row.shard, row.source): row.blocks for row in quotas_df.collect()
    } == expected


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"a": 10, "b": 100, "c": 880, "d": 10, "e": 0}
    sources_df = create_local_df(
        spark, sizes.items(), "source string, source_size long"
    )
    targets_df = compute_capped_targets(
        sources_df, MixConfig(named_weights({"a": 5, "b": 2, "c": 1, "e": 1}))
    )
    assert {row.source: row.target for row in targets_df.collect()} == {
        "a": 30,
        "b": 300,
        "c": 670,
        "d": 0,
        "e": 0,
    }


def test_spans_fill_quotas_without_repeating_tokens_within_an_epoch(spark):
    mix = mix_sources(
        documents(spark, [*ROWS, (900, generate_text(9, 900), "aa", None)]),
        RECIPE,
        word_count("text"),
    )
    spans = mix.spans().where("n_tokens > 0").collect()
    token_totals = Counter()
    token_usage = Counter()
    for span in spans:
        token_totals[span.shard, span.source] += span.n_tokens
        token_usage.update(
            (span.row.doc_id, span.epoch, span.first_token + offset)
            for offset in range(span.n_tokens)
        )
        assert 0 <= span.first_token <= span.size - span.n_tokens
    assert set(token_usage.values()) == {1}
    assert {span.epoch for span in spans} == {0, 1, 2}
    block_counts = {
        key: -(-count // RECIPE.block_tokens) for key, count in token_totals.items()
    }
    assert block_counts == {
        (quota.shard, quota.source): quota.blocks for quota in mix.quotas.collect()
    }


def test_selection_depends_on_seed_but_not_partitioning(spark):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", 19)
    runs = [(spark, RECIPE), (other_session, RECIPE), (spark, replace(RECIPE, seed=1))]
    baseline, repartitioned, reseeded = (
        collect_sorted_rows(
            mix_sources(
                documents(session, ROWS), config, word_count("text")
            ).documents()
        )
        for session, config in runs
    )
    assert baseline == repartitioned != reseeded


def test_mix_preserves_columns_and_skips_rows_without_words(spark):
    docs_df = documents(spark, [row[:3] for row in make_edge_case_rows()])
    mix = mix_sources(
        docs_df,
        MixConfig(named_weights({}, others=1), share=2, block_tokens=1),
        word_count("text"),
    )
    non_empty_df = docs_df.where(word_count("text") > 0)
    assert collect_sorted_rows(mix.documents()) == collect_sorted_rows(
        non_empty_df.union(non_empty_df)
    )
    assert sorted(
        span.row.doc_id for span in mix.spans().where("size = 0").collect()
    ) == [-2, -1]


def test_empty_input_returns_empty_mix(spark):
    mix = mix_sources(documents(spark, []), RECIPE, word_count("text"))
    assert mix.spans().isEmpty() and mix.documents().isEmpty()


def test_source_mix_query_is_within_one_block_of_targets_without_python_udfs(
    spark, medium_tables
):
    mix_df = queries.source_mix(spark, medium_tables)
    assert not any(
        operator in get_executed_plan(mix_df)
        for operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
    assert_tables_equal(
        mix_df.drop("taken", "source"),
        run_sql(queries_sql.SOURCE_TARGETS, medium_tables),
    )
    mix_pdf = mix_df.toPandas()
    assert mix_pdf.taken.between(0, 3 * mix_pdf["size"]).all()
    by_source = mix_pdf.groupby("source")
    assert (
        by_source.taken.sum() - by_source.target.first()
    ).abs().max() <= queries.SOURCE_MIX_CONFIG.block_tokens
