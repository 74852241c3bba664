"""Queries for cross-validation folds and for scoring and blending externally trained models."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import forecasts
from tidemark.operators.cleaning import build_day_series
from tidemark.operators.folds import describe_folds
from tidemark.session import materialize
from tidemark.sources import run_logs
from tidemark.sources.reports import (
    record_fold_errors,
    summarize_folds,
    write_submissions,
)
from tidemark.sources.store import Store
from tidemark.sources.tables import read_days, read_table

BLENDED_MODELS = ("3.1", "3.10", "4.0")


def time_series_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return each series' expanding-window folds: three for tuning and five for evaluation."""
    return describe_folds(build_day_series(read_days(spark, folder)))


def evaluate_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each submitted model's MSE on five time-ordered folds per series, and record the metrics."""
    fold_errors = materialize(
        forecasts.compute_fold_errors(*_read_submissions_and_days(spark, folder))
    )
    record_fold_errors(
        fold_errors, ["model_tag", "series_id"], Store.scratch(spark, "evaluation")
    )
    return fold_errors


def forecast_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the three blended models' forecasts pairwise, per series. Similar models gain little from blending."""
    return forecasts.compute_forecast_agreement(
        read_table(spark, folder, "submissions"), BLENDED_MODELS
    )


def ridge_blend(spark: SparkSession, folder: str) -> DataFrame:
    """Fit per-series ridge regression weights for blending three submitted models."""
    return forecasts.fit_blend_weights(
        *_read_submissions_and_days(spark, folder), BLENDED_MODELS
    )


def blended_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Predict all unlabelled days with one pooled blend of three submitted models, and write the submissions."""
    blended_forecasts = forecasts.blend_forecasts(
        *_read_submissions_and_days(spark, folder), BLENDED_MODELS
    )
    write_submissions(blended_forecasts, Store.scratch(spark, "blend"), "submissions")
    return blended_forecasts


def load_trial_log(spark: SparkSession, folder: str) -> DataFrame:
    """Load the logs of previous runs into a table with one row per trial and numeric hyperparameter."""
    return run_logs.load_trials(
        read_table(spark, folder, "run_log"), Store.scratch(spark, "trials")
    )


def best_trial(spark: SparkSession, folder: str) -> DataFrame:
    """Return the best logged hyperparameters for each run and learner, and save them for reuse."""
    best_trials = run_logs.get_best_trials(read_table(spark, folder, "run_log"))
    return Store.scratch(spark, "trials").write("best_settings", best_trials)


def search_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Return the running minimum MSE after each logged trial, to show how quickly a hyperparameter search converges."""
    return run_logs.get_search_progress(read_table(spark, folder, "run_log"))


def fold_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean and standard deviation of each run's logged fold errors, and record the metrics."""
    fold_errors = materialize(
        run_logs.parse_fold_errors(read_table(spark, folder, "run_log"))
    )
    record_fold_errors(fold_errors, ["run_id"], Store.scratch(spark, "runs"))
    return summarize_folds(fold_errors, ["run_id"])


def _read_submissions_and_days(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "submissions"), read_days(spark, folder)
