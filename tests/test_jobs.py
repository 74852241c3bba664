"""End-to-end tests for the data preparation, training and scoring jobs."""

import numpy as np
import pandas as pd
import pytest

from tests import made_up
from tidemark.models.learners import LEARNERS, Budget
from tidemark.queries import models

pytestmark = pytest.mark.side_by_side
SMALL_BUDGET = Budget(trials=1, most_trees={learner.name: 1 for learner in LEARNERS})
HEADERS = {"dates": "Dates", "to_predict": "ToPredict"} | {
    name: name.capitalize() for name in made_up.INPUT_COLUMNS
}


def test_train_and_forecast_beats_mean_baseline_on_holdout(spark, odd_tables):
    test_labels = (
        made_up.days(made_up.TEST_SERIES, made_up.TEST_SEED)
        .to_pandas()
        .set_index("row_id")
        .to_predict
    )
    forecasts = (
        models.train_and_forecast(spark, odd_tables)
        .toPandas()
        .set_index("row_id")
        .to_predict
    )
    actual = test_labels[forecasts.index].pipe(
        lambda labels: labels[np.isfinite(labels)]
    )
    assert ((actual - forecasts) ** 2).mean() < 0.8 * actual.var(ddof=0)
