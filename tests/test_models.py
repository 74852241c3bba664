"""Test that the models learn a predictable label without leaking evaluation rows into training."""

import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import StandardScaler
from pyspark.ml.regression import LinearRegression

from tests import brute_force, made_up
from tests.helpers import assert_tables_equal, load_clean_days
from tidemark.models import validation
from tidemark.models.examples import (
    Sample,
    build_causal_examples,
    build_filled_examples,
)
from tidemark.models.learners import LEARNERS, Budget
from tidemark.models.validation import evaluate_walk_forward
from tidemark.queries import models
from tidemark.sources.store import read_lines

pytestmark = pytest.mark.side_by_side

LEARNER_NAMES = [learner.name for learner in LEARNERS]
SINGLE_TREE_SETTINGS = Budget(
    most_trees=dict.fromkeys(LEARNER_NAMES, 1)
).standard_settings()


@pytest.fixture(scope="module")
def days(odd_tables) -> pd.DataFrame:
    """Return the cleaned training rows, with the gap-filled label as ``actual``."""
    clean_days = load_clean_days(odd_tables)
    return clean_days.assign(
        actual=clean_days.groupby("series_id").to_predict.transform(brute_force.filled)
    )


@pytest.fixture(scope="module")
def examples(spark, odd_tables):
    return build_filled_examples(spark.read.parquet(f"{odd_tables}/train_days.parquet"))


@pytest.mark.parametrize(
    "query",
    [
        models.boosted_regression,
        models.forest_regression,
        models.shallow_boosted_regression,
    ],
)
def test_each_learner_beats_mean_baseline_on_holdout(spark, odd_tables, days, query):
    train, holdout = expanding_folds(days, 3)[-1]
    forecasts = query(spark, odd_tables)
    assert_tables_equal(forecasts.select("row_id", "actual"), holdout)
    assert mse(forecasts.toPandas(), "predicted") < 0.8 * mse(
        holdout.assign(guess=train.actual.mean()), "guess"
    )


def test_stacking_ensemble_is_weighted_blend_and_beats_mean_baseline(
    spark, odd_tables, days
):
    train, holdout = expanding_folds(days, 3)[-1]
    forecasts = models.stacking_ensemble(spark, odd_tables).toPandas()
    mean = train.actual.mean()
    blend = mean + sum(
        forecasts[f"w_{name}"] * (forecasts[name] - mean) for name in LEARNER_NAMES
    )
    assert sorted(forecasts.row_id) == sorted(holdout.row_id)
    np.testing.assert_allclose(forecasts.predicted, blend, atol=1e-12)
    assert mse(forecasts, "predicted") < 0.8 * mse(
        forecasts.assign(guess=mean), "guess"
    )


def test_out_of_fold_blocks_are_contiguous_and_learners_beat_mean_baseline(
    spark, odd_tables, days
):
    predictions = models.out_of_fold_predictions(spark, odd_tables).toPandas()
    blocks = np.array_split(
        days.sort_values(["dates", "series_id", "row_id"]).row_id.to_numpy(), 5
    )
    assert [set(rows.row_id) for _, rows in predictions.groupby("block")] == list(
        map(set, blocks)
    )
    # Exclude series 7: its outlier label is confined to one block, so it cannot be learned from the others.
    inliers = predictions[predictions.series_id != 7]
    assert all(
        mse(inliers, name) < 0.8 * inliers.actual.var(ddof=0) for name in LEARNER_NAMES
    )


def test_feature_importance_favors_informative_features_and_ignores_constant(
    spark, tmp_path, store
):
    days = (
        made_up.days({1: ("2019-01-01", 600)}, 6)
        .to_pandas()
        .assign(features_4=0.3)
        .query("series_id == 1")
    )
    days.to_parquet(tmp_path / "train_days.parquet", index=False)
    ranking = (
        models.feature_importance(spark, str(tmp_path), store.root)
        .toPandas()
        .set_index("feature")
    )
    assert list(ranking.index) == made_up.INPUT_COLUMNS
    assert ranking.importance.sum() == pytest.approx(1)
    assert ranking.importance.idxmax() in ("features_0", "features_2")
    assert ranking.importance["features_4"] == 0
    assert list(ranking.selected) == list(ranking.importance > 0.001)
    assert read_lines(spark, store.latest("selected_features")) == list(
        ranking.index[ranking.selected]
    )


def test_large_samples_are_fitted_sequentially(examples):
    sample = Sample.of(examples)
    assert sample.fits_at_once > 1 == replace(sample, n=10**11).fits_at_once


def test_tuning_prunes_weak_trials_and_selects_best_completed_trial_per_learner(
    spark, odd_tables
):
    for _, trials in (
        models.tune_with_pruning(spark, odd_tables).toPandas().groupby("learner")
    ):
        assert trials.pruned.any()
        assert list(trials.pruned) == list(trials.mse_2.isna())
        assert pd.notna(trials.mse_1[trials.mse_0.idxmin()])
        assert list(trials.index[trials.is_best]) == [trials.mse.idxmin()]


@pytest.mark.parametrize("tables", ["odd_tables", "medium_tables"])
def test_linear_benchmark_is_refitted_per_fold(spark, folders, tables):
    input_dir, rows = folders[tables], []
    for fold, (train, holdout) in enumerate(
        expanding_folds(load_forward_filled_days(input_dir), 5)
    ):
        x_train = train.filter(like="features_")
        x_holdout = holdout.filter(like="features_")
        mean = train.actual.mean()
        scale = x_train.std(ddof=0).where(x_train.nunique() > 1, 1)
        weights = brute_force.fit_ridge(
            ((x_train - x_train.mean()) / scale).to_numpy(), train.actual - mean
        )
        holdout = holdout.assign(
            model=mean + (x_holdout - x_train.mean()) / scale @ weights, guess=mean
        )
        rows.append(
            (
                fold,
                len(train),
                len(holdout),
                mse(holdout, "model"),
                mse(holdout, "guess"),
            )
        )
    actual = models.walk_forward_cv(spark, input_dir)
    assert_tables_equal(actual, pd.DataFrame(rows, columns=actual.columns), 1e-12)


def test_walk_forward_accepts_any_estimator(spark, odd_tables):
    scaler = StandardScaler(inputCol="features", outputCol="scaled")
    mean_regressor = LinearRegression(featuresCol="scaled", regParam=1e12)
    examples = build_causal_examples(
        spark.read.parquet(f"{odd_tables}/train_days.parquet")
    )
    folds = expanding_folds(load_forward_filled_days(odd_tables), 5)
    expected = [
        mse(holdout.assign(guess=train.actual.mean()), "guess")
        for train, holdout in folds
    ]
    assert evaluate_walk_forward(
        examples, Pipeline(stages=[scaler, mean_regressor])
    ) == pytest.approx(expected)


def test_forest_walk_forward_beats_mean_baseline(spark, odd_tables):
    errors = models.forest_walk_forward(spark, odd_tables).toPandas()
    folds = expanding_folds(load_forward_filled_days(odd_tables), 5)
    assert list(errors.fold) == list(range(5))
    assert errors.mse.sum() < sum(
        mse(holdout.assign(guess=train.actual.mean()), "guess")
        for train, holdout in folds
    )


def test_backtest_covers_all_folds_and_beats_baseline(spark, odd_tables, store):
    forecasts = models.ensemble_backtest(spark, odd_tables, output_folder=store.root)
    folds = enumerate(expanding_folds(load_forward_filled_days(odd_tables), 5))
    expected = pd.concat(
        holdout.assign(fold=fold, baseline=train.actual.mean())
        for fold, (train, holdout) in folds
    )
    assert_tables_equal(
        forecasts.select("row_id", "fold", "actual", "baseline"), expected
    )
    assert mse(forecasts.toPandas(), "predicted") < mse(expected, "baseline")
    errors = [
        mse(rows, "predicted") for _, rows in forecasts.toPandas().groupby("fold")
    ]
    metrics = store.read("metrics").orderBy("tag", "step").toPandas()
    assert list(metrics.value) == pytest.approx(
        [*errors, np.mean(errors), np.std(errors)]
    )


def test_restart_reuses_saved_study(spark, odd_tables, days):
    attempts = (
        models.retrain_from_saved_study(spark, odd_tables)
        .toPandas()
        .set_index("learner")
        .sort_index()
    )
    first, second = (rows for _, rows in attempts.groupby("attempt"))
    assert list(first.index) == list(second.index) == LEARNER_NAMES
    assert (~first.reused & (first.trials_run > 0) & first.ensemble_mse.isna()).all()
    assert (
        second.reused
        & (second.trials_run == 0)
        & (second.ensemble_mse < days.actual.var(ddof=0))
    ).all()
    assert first[["settings", "search_mse"]].equals(second[["settings", "search_mse"]])
    assert all("max_depth" in json.loads(params) for params in first.settings)


def expanding_folds(
    days: pd.DataFrame, num_folds: int
) -> list[tuple[pd.DataFrame, pd.DataFrame]]:
    dates = np.sort(days.dates.unique())
    blocks = np.split(dates[-num_folds * (len(dates) // (num_folds + 1)) :], num_folds)
    return [
        (days[days.dates < block[0]], days[days.dates.isin(block)]) for block in blocks
    ]


def load_forward_filled_days(input_dir: str) -> pd.DataFrame:
    days = load_clean_days(input_dir)
    feature_cols = list(days.filter(like="features_"))
    days[feature_cols] = days.groupby("series_id")[feature_cols].ffill().fillna(0)
    return days.rename(columns={"to_predict": "actual"}).dropna(subset="actual").copy()


def mse(pdf: pd.DataFrame, prediction_col: str) -> float:
    return ((pdf.actual - pdf[prediction_col]) ** 2).mean(skipna=False)
