"""Test sharding by extendible hashing against a recursive reference implementation."""

from collections import Counter
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    sample,
)
from tidemark.llm import queries
from tidemark.llm.sharding import (
    HASH_BITS,
    assign_shards,
    build_directory,
    partition_by_shard,
    key_hash,
    write_shards,
)

pytestmark = pytest.mark.side_by_side

ROWS = [(n, generate_text(n, n % 40, "bb")) for n in range(600)]


def split_recursively(
    rows: list[tuple], max_bytes: int, prefix: str = ""
) -> dict[int, str]:
    if len(rows) <= 1 or sum(size for _, _, size in rows) <= max_bytes:
        return {key: f"h{prefix}" for key, _, _ in rows}
    child_buckets = [
        [row for row in rows if f"{row[1]:0{HASH_BITS}b}".startswith(prefix + bit)]
        for bit in "01"
    ]
    return split_recursively(
        child_buckets[0], max_bytes, prefix + "0"
    ) | split_recursively(child_buckets[1], max_bytes, prefix + "1")


@pytest.mark.parametrize("limit", [300, 5_000, 10**9])
def test_splits_only_oversized_buckets(spark, limit):
    docs_df = documents(spark, ROWS)
    hashed_rows = docs_df.select(
        "doc_id", key_hash("doc_id"), F.octet_length("text")
    ).collect()
    assert dict(
        assign_shards(docs_df, limit).select("doc_id", "shard").collect()
    ) == split_recursively(hashed_rows, limit)


def test_directory_slots_map_to_buckets_with_matching_prefix(spark):
    directory = build_directory(documents(spark, ROWS), 9_000)
    slots = directory.slots().collect()
    assert sorted(row.slot for row in slots) == list(range(1 << directory.index_bits))
    assert all(
        row.slot >> (directory.index_bits - row.depth) == row.prefix for row in slots
    )
    assert len({row.depth for row in slots}) > 1


def test_appending_data_moves_rows_only_to_child_shards(spark):
    before, after = (
        assign_shards(documents(spark, ROWS[:n]), 5_000).select("doc_id", "shard")
        for n in (500, 600)
    )
    after = dict(after.collect())
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.collect())


def test_shards_respect_size_limit_with_edge_case_rows_and_hot_key(spark, tmp_path):
    hot_key_rows = [(7, generate_text(n % 3, 20)) for n in range(300)]
    docs_df = documents(spark, ROWS + make_edge_case_rows() + hot_key_rows)
    path = f"{tmp_path}/out"
    written_df = write_shards(
        assign_shards(docs_df.withColumn("shard", F.lit(0)), 5_000), path
    )
    assert collect_sorted_rows(written_df.drop("shard")) == collect_sorted_rows(docs_df)
    shards = (
        written_df.groupBy("shard")
        .agg(F.expr("sum(octet_length(text)) AS bytes"), F.expr("count(*) AS n"))
        .collect()
    )
    assert [shard.n for shard in shards if (shard.bytes or 0) > 5_000] == [1]
    file_counts = Counter(file.parent.name for file in Path(path).rglob("*.parquet"))
    assert file_counts == {f"shard={shard.shard}": 1 for shard in shards}


def test_empty_input_writes_no_shards(spark, tmp_path):
    assert write_shards(
        assign_shards(documents(spark, [])), f"{tmp_path}/out"
    ).isEmpty()


def test_hash_shards_query_returns_byte_size_of_every_document(spark, small_tables):
    expected = {
        row.doc_id: len(row.text.encode()) for row in sample(small_tables).itertuples()
    }
    assert (
        dict(
            queries.hash_shards(spark, small_tables)
            .select("doc_id", "n_bytes")
            .collect()
        )
        == expected
    )


@pytest.mark.parametrize(
    ("rows", "key"),
    [(0, "id"), (3, "id"), (400, "id"), (400, "if(id % 3 = 0, NULL, id)")],
)
def test_each_shard_is_contiguous_within_one_partition(spark, rows, key):
    docs_df = spark.range(0, rows, numPartitions=3).selectExpr(
        f"{key} AS doc_id", "repeat('x', int(id % 40)) AS text"
    )
    partitioned_rows = (
        partition_by_shard(docs_df, 500)
        .selectExpr("*", "spark_partition_id() AS part")
        .collect()
    )
    assert Counter(row[:3] for row in partitioned_rows) == Counter(
        map(tuple, assign_shards(docs_df, 500).collect())
    )
    runs = [
        run for run, _ in groupby((row.part, row.shard) for row in partitioned_rows)
    ]
    assert len(runs) == len({shard for _, shard in runs})
    if key == "id":
        assert len(runs) == len({partition_id for partition_id, _ in runs})
