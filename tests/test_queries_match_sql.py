"""Check that every query with a SQL version returns the same rows as that version."""

import importlib

import pytest

from tests.helpers import assert_tables_equal, run_sql

pytestmark = pytest.mark.side_by_side

MODULES = ("indicators", "features", "profiles", "diagnostics", "evaluation", "streams")


def collect_sql_query_cases() -> list:
    cases = []
    for module in MODULES:
        query_module, sql_module = (
            importlib.import_module(f"tidemark.queries.{module}{suffix}")
            for suffix in ("", "_sql")
        )
        for name, query in vars(query_module).items():
            if getattr(query, "__module__", None) == query_module.__name__ and hasattr(
                sql_module, name.upper()
            ):
                cases.append(
                    pytest.param(query, getattr(sql_module, name.upper()), id=name)
                )
    return cases


@pytest.mark.parametrize(("query", "sql"), collect_sql_query_cases())
def test_query_matches_sql_on_sample_tables(spark, small_tables, query, sql):
    assert_tables_equal(query(spark, small_tables), run_sql(sql, small_tables))


@pytest.mark.usefixtures("either_layout")
@pytest.mark.parametrize(("query", "sql"), collect_sql_query_cases())
def test_query_matches_sql_on_edge_cases(spark, odd_tables, query, sql):
    expected = run_sql(sql, odd_tables)
    assert expected.num_rows > 0
    assert_tables_equal(query(spark, odd_tables), expected)
