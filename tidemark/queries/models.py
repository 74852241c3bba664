"""Queries for models trained on all series pooled together.

Every tree-model query takes a ``budget`` that limits trials and trees. The default is small because Spark runs a
job for each level of each boosted tree; ``Budget()`` is the full budget, which the jobs use by default. Queries
that save output take an ``output_folder``, which defaults to a new folder in the shared directory.
"""

import json
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.numeric import finite_or_null
from tidemark.functions.statistics import mean_squared_error
from tidemark.models import stacking, validation
from tidemark.models.examples import (
    Sample,
    forward_fill_labelled_days,
    build_causal_examples,
    build_filled_examples,
    fitting,
    assemble_features,
)
from tidemark.models.learners import (
    BOOSTED,
    FOREST,
    LEARNERS,
    SHALLOW_BOOSTED,
    SHALLOW_SUBSTITUTE_PARAMS,
    Budget,
    Learner,
)
from tidemark.models.selection import (
    importances,
    important_positions,
    standardize_features,
)
from tidemark.models.tuning import Study, adaptive_search, random_search, trial_table
from tidemark.operators.cleaning import DAY_ID_COLUMNS, LABEL, get_input_columns
from tidemark.operators.folds import EVALUATION_FOLDS, DateFolds
from tidemark.plans.datasets import LEAK_FREE
from tidemark.plans.preparation import load_prepared, prepare
from tidemark.plans.training import find_study, fit_and_save, load_model, train
from tidemark.session import create_local_df, materialize
from tidemark.sources.reports import record_fold_errors
from tidemark.sources.store import Store, write_lines
from tidemark.sources.tables import read_days

MODEL_ID = "1.0"

# Queries that fit more models get fewer trees per model.
QUICK_FIT = Budget(most_trees={"boosted": 60, "forest": 150, "shallow_boosted": 100})
QUICK_STACK = Budget(most_trees={"boosted": 8, "forest": 20, "shallow_boosted": 10})
QUICK_SEARCH = Budget(
    trials=4, most_trees={"boosted": 4, "forest": 8, "shallow_boosted": 10}
)
QUICK_TRAINING = Budget(
    trials=2, most_trees={"boosted": 4, "forest": 8, "shallow_boosted": 8}
)

_ATTEMPTS_SCHEMA = (
    "attempt int, learner string, reused boolean, trials_run int, settings string,"
    " search_mse double, ensemble_mse double"
)


def feature_importance(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Return gain-based feature importances from 100 boosted trees and save the selected names in column order."""
    days = read_days(spark, folder)
    (examples,) = standardize_features(build_filled_examples(days))
    input_columns = get_input_columns(days)
    scores = importances(Sample.of(examples))
    selected_indices = important_positions(scores)
    with Store.at(spark, output_folder).new_version("selected_features") as path:
        write_lines(spark, path, [input_columns[index] for index in selected_indices])
    rows = [
        (name, index, scores[index], index in selected_indices)
        for index, name in enumerate(input_columns)
    ]
    return create_local_df(
        spark,
        rows,
        "feature string, column_index int, importance double, selected boolean",
    )


def boosted_regression(
    spark: SparkSession, folder: str, budget: Budget = QUICK_FIT
) -> DataFrame:
    """Forecast the last 25% of dates with deep boosted trees trained on the earlier dates."""
    return _predict_holdout(spark, folder, BOOSTED, budget)


def forest_regression(
    spark: SparkSession, folder: str, budget: Budget = QUICK_FIT
) -> DataFrame:
    """Forecast the last 25% of dates with a random forest trained on the earlier dates."""
    return _predict_holdout(spark, folder, FOREST, budget)


def shallow_boosted_regression(
    spark: SparkSession, folder: str, budget: Budget = QUICK_FIT
) -> DataFrame:
    """Forecast the last 25% of dates with shallow boosted trees that use a high learning rate."""
    return _predict_holdout(spark, folder, SHALLOW_BOOSTED, budget)


def tune_boosted(
    spark: SparkSession,
    folder: str,
    budget: Budget = QUICK_SEARCH,
    output_folder: str | None = None,
) -> DataFrame:
    """Tune deep boosted trees on three time-ordered folds, save the best parameters and return the trials."""
    return _run_tuning_trials(spark, folder, BOOSTED, budget, output_folder)


def tune_forest(
    spark: SparkSession,
    folder: str,
    budget: Budget = QUICK_SEARCH,
    output_folder: str | None = None,
) -> DataFrame:
    """Tune the random forest on three time-ordered folds, save the best parameters and return the trials."""
    return _run_tuning_trials(spark, folder, FOREST, budget, output_folder)


def tune_shallow_boosted(
    spark: SparkSession,
    folder: str,
    budget: Budget = QUICK_SEARCH,
    output_folder: str | None = None,
) -> DataFrame:
    """Tune shallow boosted trees on three time-ordered folds, save the best parameters and return the trials.

    The saved parameters include the leaf size and subsampling rate, which substitute for parameters MLlib lacks.
    """
    return _run_tuning_trials(
        spark, folder, SHALLOW_BOOSTED, budget, output_folder
    ).drop(*SHALLOW_SUBSTITUTE_PARAMS)


def tune_with_pruning(
    spark: SparkSession,
    folder: str,
    budget: Budget = QUICK_SEARCH,
    output_folder: str | None = None,
) -> DataFrame:
    """Tune all three learners with an adaptive search, pruning trials that score worse than the median."""
    trials = adaptive_search(
        _read_training_examples(spark, folder),
        LEARNERS,
        budget,
        wave_size=min(8, math.ceil(budget.trials / 2)),
    )
    Study.of(trials, budget).save(Store.at(spark, output_folder), MODEL_ID)
    return trial_table(spark, trials)


def out_of_fold_predictions(
    spark: SparkSession, folder: str, budget: Budget = QUICK_STACK
) -> DataFrame:
    """Return each learner's out-of-fold prediction for every training day, used as the input for stacking."""
    predictions = stacking.out_of_fold_predictions(
        _read_training_examples(spark, folder), budget.standard_settings()
    )
    return predictions.select(
        *DAY_ID_COLUMNS,
        "block",
        F.col(LABEL).alias("actual"),
        *[learner.name for learner in LEARNERS],
    )


def stacking_ensemble(
    spark: SparkSession,
    folder: str,
    budget: Budget = QUICK_STACK,
    output_folder: str | None = None,
) -> DataFrame:
    """Forecast the last 25% of dates with the saved and reloaded ensemble, including base predictions and weights."""
    train_df, holdout_df = validation.hold_out_last_quarter(
        _read_training_examples(spark, folder)
    )
    ensemble = fit_and_save(
        train_df, budget.standard_settings(), Store.at(spark, output_folder), MODEL_ID
    )
    return ensemble.predict(holdout_df).select(
        *DAY_ID_COLUMNS, F.col(LABEL).alias("actual"), *ensemble.parts()
    )


def walk_forward_cv(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate a ridge baseline on five expanding-window folds, refitting the scaler and model for each fold."""
    days = read_days(spark, folder)
    folds = DateFolds.of(
        days.where(F.col("dates").isNotNull() & finite_or_null(LABEL).isNotNull()),
        EVALUATION_FOLDS,
    )
    return validation.evaluate_ridge_walk_forward(
        forward_fill_labelled_days(days), len(get_input_columns(days)), folds
    )


def forest_walk_forward(
    spark: SparkSession, folder: str, budget: Budget = QUICK_STACK
) -> DataFrame:
    """Evaluate the random forest on the ridge baseline's folds, to check whether trees justify their extra cost."""
    forest = FOREST.estimator(budget.afford(FOREST, FOREST.standard))
    errors = validation.evaluate_walk_forward(
        build_causal_examples(read_days(spark, folder)), forest
    )
    return create_local_df(spark, enumerate(errors), "fold int, mse double")


def ensemble_backtest(
    spark: SparkSession,
    folder: str,
    budget: Budget = QUICK_STACK,
    output_folder: str | None = None,
) -> DataFrame:
    """Return the ensemble's out-of-sample forecasts on five expanding-window folds and record each fold's MSE."""
    examples = build_causal_examples(read_days(spark, folder))
    forecasts = materialize(
        validation.backtest_ensemble(examples, budget.standard_settings())
    )
    errors = forecasts.groupBy("fold").agg(
        mean_squared_error("actual", "predicted").alias("mse")
    )
    record_fold_errors(
        errors.withColumn("in_sample", F.lit(False)),
        ["in_sample"],
        Store.at(spark, output_folder),
    )
    return forecasts


def retrain_from_saved_study(
    spark: SparkSession, folder: str, budget: Budget = QUICK_TRAINING
) -> DataFrame:
    """Simulate a restart: attempt 1 tunes, saves its study and stops; attempt 2 reuses it and fits the ensemble."""
    store = Store.scratch(spark, "restart")

    def run_attempt(attempt: int, fit_ensemble: bool) -> list[tuple]:
        examples, ensemble_mse = _read_training_examples(spark, folder), None
        study, trials = find_study(examples, store, MODEL_ID, budget, reuse=True)
        if fit_ensemble:
            predictions = fit_and_save(
                examples, study.settings, store, MODEL_ID
            ).predict(examples)
            ensemble_mse = predictions.agg(
                mean_squared_error(LABEL, "predicted")
            ).first()[0]
        trial_learners = [trial.learner.name for trial in trials]
        return [
            (
                attempt,
                name,
                not trials,
                trial_learners.count(name),
                json.dumps(params),
                study.errors[name],
                ensemble_mse,
            )
            for name, params in study.settings.items()
        ]

    return create_local_df(
        spark,
        run_attempt(1, fit_ensemble=False) + run_attempt(2, fit_ensemble=True),
        _ATTEMPTS_SCHEMA,
    )


def train_and_forecast(
    spark: SparkSession,
    folder: str,
    budget: Budget = QUICK_TRAINING,
    output_folder: str | None = None,
) -> DataFrame:
    """Run the preparation and training jobs, and return the forecast for every test day."""
    output_root = Store.at(spark, output_folder).root
    prepare(spark, folder, output_root)
    return train(spark, output_root, output_root, MODEL_ID, budget)


def leak_free_forecast(
    spark: SparkSession,
    folder: str,
    budget: Budget = QUICK_TRAINING,
    output_folder: str | None = None,
) -> DataFrame:
    """Prepare and train without look-ahead leakage, and return forecasts for the stacking folds and every test day.

    No values are backward-filled, test features use the training days as history, and each fold is forecast by
    learners trained only on earlier dates.
    """
    store = Store.at(spark, output_folder)
    prepare(spark, folder, store.root, options=LEAK_FREE)
    train(spark, store.root, store.root, MODEL_ID, budget)
    datasets = load_prepared(spark, store.root)
    ensemble = load_model(datasets, store, MODEL_ID)
    fold_forecasts = store.read(f"fold_forecasts/{MODEL_ID}").withColumnsRenamed(
        {"block": "fold", LABEL: "actual"}
    )
    test_forecasts = ensemble.predict(
        assemble_features(datasets.test_rows(), datasets.features)
    ).withColumn("split", F.lit("test"))
    forecasts = fold_forecasts.withColumn("split", F.lit("train")).unionByName(
        test_forecasts, allowMissingColumns=True
    )
    return forecasts.select(
        "split", *DAY_ID_COLUMNS, "fold", "actual", *ensemble.parts()
    )


def _read_training_examples(spark: SparkSession, folder: str) -> DataFrame:
    return build_filled_examples(read_days(spark, folder))


def _predict_holdout(
    spark: SparkSession, folder: str, learner: Learner, budget: Budget
) -> DataFrame:
    train_df, holdout_df = validation.hold_out_last_quarter(
        _read_training_examples(spark, folder)
    )
    sample = Sample.of(train_df)
    params = budget.afford(learner, learner.standard)
    with fitting(sample):
        forecasts = learner.fit(sample, params).predict(holdout_df)
    num_trees = F.lit(params["trees"]).alias("trees")
    return forecasts.select(
        *DAY_ID_COLUMNS, F.col(LABEL).alias("actual"), "predicted", num_trees
    )


def _run_tuning_trials(
    spark: SparkSession,
    folder: str,
    learner: Learner,
    budget: Budget,
    output_folder: str | None,
) -> DataFrame:
    trials = random_search(_read_training_examples(spark, folder), [learner], budget)
    Study.of(trials, budget).save(Store.at(spark, output_folder), MODEL_ID)
    return trial_table(spark, trials).drop("learner", "pruned")
