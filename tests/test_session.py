"""Tests for materializing intermediate results in the cluster's shared directory."""

from functools import partial
from types import SimpleNamespace

import pytest

from tidemark.files import path_exists
from tidemark.session import (
    materialize,
    run_concurrently,
    get_shared_dir,
    temporary_tables,
)


def test_materialize_writes_to_shared_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(get_shared_dir(spark).removeprefix("file:") in file for file in files)


def test_temporary_tables_removes_only_tables_written_in_its_scope(spark):
    outer_df = materialize(spark.range(3))
    with temporary_tables():
        temp_dfs = [
            materialize(outer_df),
            *run_concurrently(spark, [partial(materialize, outer_df)]),
        ]
        files = [file for df in temp_dfs for file in df.inputFiles()]
        assert all(path_exists(spark, file) for file in files)
    assert not any(path_exists(spark, file) for file in files)
    assert outer_df.count() == 3


def test_rejects_cluster_without_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=r"spark\.checkpoint\.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_preserves_result_order(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (5, 1, 3)]) == [
        5,
        1,
        3,
    ]
