"""Tests for rows packed into a single array column: rebatching, gap filling and feature binning."""

from itertools import groupby, pairwise
from operator import length_hint

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from tests import made_up
from tests.helpers import assert_tables_equal, load_clean_days
from tidemark.operators import batches, features
from tidemark.operators.cleaning import VALUES_COL, build_day_series
from tidemark.operators.filling import forward_fill_matrix, fill_array_gaps
from tidemark.session import get_parallelism
from tidemark.sources.tables import read_days


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 6), max_size=40).map(sorted),
    st.lists(st.integers(0, 40)).map(sorted),
)
def test_aligned_batches_preserve_rows_and_never_split_a_key(keys, split_points):
    batch = pa.record_batch({"key": pa.array(keys, pa.int64())})
    input_batches = [
        batch[start:end] for start, end in pairwise([0, *split_points, 40])
    ]
    tables = [
        table["key"].to_pylist()
        for table in batches.align_batches_to_groups(input_batches, ["key"])
    ]
    assert [key for table in tables for key in table] == keys
    assert all(earlier[-1] < later[0] for earlier, later in pairwise(tables))


@settings(deadline=None)
@given(
    arrays(
        float,
        array_shapes(min_dims=2, max_dims=2),
        elements=st.sampled_from([np.nan, np.inf, 0, 1, 2]),
    )
)
def test_forward_fill_matches_pandas(values):
    initial_values = np.arange(values.shape[1]) + 10.0
    expected = (
        pd.DataFrame(values)
        .replace(np.inf, np.nan)
        .ffill()
        .fillna(pd.Series(initial_values))
    )
    np.testing.assert_array_equal(forward_fill_matrix(values, initial_values), expected)


def test_cluster_by_key_preserves_rows_and_buffers_one_chunk_at_a_time(monkeypatch):
    input_table = pa.table({"key": ["b", "a"] * 5, "number": range(10)})
    input_batches = iter([input_table.slice(offset, 2) for offset in range(0, 10, 2)])
    monkeypatch.setattr(batches, "CLUSTER_BYTES", input_table.slice(0, 2).nbytes + 1)
    chunks = (
        table["number"].to_pylist()
        for table in batches.cluster_by_key(input_batches, "key")
    )
    assert (next(chunks), length_hint(input_batches)) == ([0, 2, 1, 3], 3)
    assert list(chunks) == [[4, 6, 5, 7], [8, 9]]


def test_feature_table_is_clustered_by_base_column_within_partitions(spark, odd_tables):
    features_df = features.feature_table(read_days(spark, odd_tables))
    rows = features_df.selectExpr(
        "spark_partition_id() AS task", "feature", "series_id", "dates"
    ).toPandas()
    assert len(rows)
    for _, partition in rows.groupby("task"):
        assert len(list(groupby(partition.feature))) == partition.feature.nunique()
    assert rows.groupby(
        ["task", "feature", "series_id"]
    ).dates.is_monotonic_increasing.all()


def test_long_history_adds_partitions_only_to_cap_partition_size(
    spark, odd_tables, monkeypatch
):
    source = features.TableDaySource(
        read_days(spark, odd_tables, "test"), history=read_days(spark, odd_tables)
    )
    monkeypatch.setattr("tidemark.operators.blocks.SMALLEST_TASK_VALUES", 1)
    monkeypatch.setattr("tidemark.operators.blocks.LARGEST_TASK_VALUES", 100)
    assert source.series(source.inputs, 100).partitions == get_parallelism(spark)
    monkeypatch.setattr("tidemark.operators.blocks.LARGEST_PARTITION_VALUES", 1_000)
    assert source.series(source.inputs, 100).partitions > get_parallelism(spark)


def test_fill_array_gaps_supports_forward_fill_only(spark, odd_tables, either_layout):
    days = load_clean_days(odd_tables)
    expected = days.assign(
        **{
            VALUES_COL: days.groupby("series_id")[made_up.INPUT_COLUMNS]
            .ffill()
            .fillna(0)
            .to_numpy()
            .tolist()
        }
    )
    filled = fill_array_gaps(
        build_day_series(read_days(spark, odd_tables), packed=made_up.INPUT_COLUMNS),
        backward=False,
    )
    assert_tables_equal(filled.rows.select("row_id", VALUES_COL), expected)


def test_bins_are_monotonic_balanced_and_separate_rare_values(spark, odd_tables):
    days = read_days(spark, odd_tables)
    names = ["features_0", "features_1_roc_5", "is_quarter_start_direction"]
    edges = dict(
        features.compute_feature_statistics(days, bins=8)
        .select("feature", "edges")
        .collect()
    )
    binned_df = features.build_binned_feature_vectors(
        days, {name: edges[name] for name in names}
    )
    values, bins = (
        pd.DataFrame(
            vectors_df.orderBy("row_id").toPandas().features.tolist(), columns=names
        )
        for vectors_df in (features.build_feature_vectors(days, names), binned_df)
    )
    assert all(
        bins[name][values[name].argsort()].is_monotonic_increasing for name in names
    )
    for name in names[:2]:
        assert list(bins[name].value_counts(normalize=True)) == pytest.approx(
            [1 / 8] * 8, abs=0.03
        )
    assert bins.is_quarter_start_direction.nunique() == 3
