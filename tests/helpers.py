"""Helpers for running reference SQL queries in DuckDB and comparing tables."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidemark.queries.shared_sql import DAYS_CTES, QUOTE_POINTS_CTES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def load_clean_days(data_dir: str, split: str = "train") -> pd.DataFrame:
    """Load deduplicated rows with a date and finite values, ordered by series and 1-based row number ``t``."""
    return run_sql(
        f"WITH {DAYS_CTES} FROM days WHERE split = '{split}' ORDER BY series_id, t",
        data_dir,
    ).to_pandas()


def load_clean_quotes(data_dir: str) -> pd.DataFrame:
    return run_sql(
        f"WITH {QUOTE_POINTS_CTES} FROM points ORDER BY s, t", data_dir
    ).to_pandas()


def assert_tables_equal(
    actual: DataFrame,
    expected: DataFrame | pa.Table | pd.DataFrame,
    tolerance: float = 1e-8,
) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order.

    Floating-point values are compared using ``tolerance`` as both an absolute and a relative tolerance.
    """
    actual_table = actual.toArrow()
    if isinstance(expected, pd.DataFrame):
        nullable_schema = pa.schema(
            [field.with_nullable(True) for field in actual_table.schema]
        )
        expected = pa.Table.from_pandas(expected, nullable_schema, preserve_index=False)
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual_table.column_names == expected_table.column_names
    assert actual_table.num_rows == expected_table.num_rows
    actual_table, expected_table = _sorted(actual_table), _sorted(expected_table)
    for name in actual_table.column_names:
        _assert_column_equal(name, actual_table[name], expected_table[name], tolerance)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sorted(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_column_equal(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray, tolerance: float
) -> None:
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), err_msg=f"nulls of {name}"
    )
    if pa.types.is_list(actual.type):
        _assert_column_equal(
            name, pc.list_flatten(actual), pc.list_flatten(expected), tolerance
        )
        return
    assert actual.type == expected.type, name
    if pa.types.is_floating(actual.type):
        assert np.isfinite(actual.drop_null()).all(), name
        np.testing.assert_allclose(
            actual, expected, rtol=max(tolerance, 1e-8), atol=tolerance, err_msg=name
        )
    else:
        np.testing.assert_array_equal(
            actual.drop_null(), expected.drop_null(), err_msg=name
        )
