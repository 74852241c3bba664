"""Tests for the ``query`` and ``follow`` CLI commands."""

import pytest

from tests.helpers import assert_tables_equal, run_sql
from tidemark.cli import main
from tidemark.queries import profiles_sql, streams_sql
from tidemark.sources.tables import read_table
from tidemark.streaming.feature_store import QuoteFeatureStore


def test_query_writes_table_named_after_query(odd_tables, store):
    main(["query", "calendar_gaps", odd_tables, store.root])
    assert_tables_equal(
        store.read("calendar_gaps"), run_sql(profiles_sql.CALENDAR_GAPS, odd_tables)
    )


def test_unknown_query_exits_and_lists_available_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "input", "output"])
    assert "calendar_gaps" in capsys.readouterr().err


def test_follow_is_idempotent(spark, odd_tables, store, tmp_path):
    read_table(spark, odd_tables, "quotes").write.parquet(f"{tmp_path}/inbox")
    for _ in range(2):
        main(["follow", "features", f"{tmp_path}/inbox", store.root])
    assert_tables_equal(
        QuoteFeatureStore(store).read(),
        run_sql(streams_sql.INCREMENTAL_FEATURE_UPSERT, odd_tables),
    )
    assert len(store.versions("quote_features")) == 1
