"""Test that queries handle empty input tables and that training fails with a clear error."""

import inspect

import pytest

from tests import made_up
from tidemark.queries import indicators, models, profiles

pytestmark = pytest.mark.side_by_side

NUM_INPUTS = len(made_up.INPUT_COLUMNS)
ONE_ROW_PER_COLUMN = {
    profiles.null_counts: 2 * NUM_INPUTS + 1,
    profiles.describe_columns: 2 * NUM_INPUTS,
    profiles.describe_columns_approx: 2 * NUM_INPUTS,
    profiles.distinct_counts: NUM_INPUTS,
    profiles.distinct_counts_approx: NUM_INPUTS,
    profiles.train_test_shift: NUM_INPUTS,
    profiles.prune_correlated: NUM_INPUTS,
    profiles.correlation_matrix: (NUM_INPUTS + 1) ** 2,
}


@pytest.mark.parametrize("query", [models.walk_forward_cv, models.ensemble_backtest])
def test_queries_handle_empty_input(spark, empty_tables, query):
    assert len(query(spark, empty_tables).collect()) == ONE_ROW_PER_COLUMN.get(query, 0)


@pytest.mark.parametrize("query", [models.boosted_regression])
def test_training_raises_on_empty_input(spark, empty_tables, query):
    with pytest.raises(ValueError, match="no rows to train on"):
        query(spark, empty_tables)
