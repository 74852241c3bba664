"""Walk-forward validation on time-ordered folds. All fitting uses only the dates before each validation period."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.statistics import mean_squared_error
from tidemark.models.examples import Sample
from tidemark.models.learners import FittedModel, Hyperparameters
from tidemark.models.selection import (
    SELECTOR,
    importances,
    important_positions,
    keep_features,
    standardize_features,
)
from tidemark.models.stacking import fit_ensemble
from tidemark.operators.cleaning import VALUES_COL, DAY_ID_SCHEMA, DAY_ID_COLUMNS, LABEL
from tidemark.operators.folds import (
    EVALUATION_FOLDS,
    TRAINING_ONLY,
    TUNING_FOLDS,
    DateFolds,
)
from tidemark.operators.pair_sums import PairSums, compute_pair_sums
from tidemark.operators.regression import RIDGE_ALPHA
from tidemark.operators.reshaping import union
from tidemark.session import checkpoint, create_local_df, run_concurrently

_BENCHMARK_SCHEMA = (
    "fold int, train_rows bigint, valid_rows bigint, mse double, baseline_mse double"
)
_BACKTEST_SCHEMA = (
    f"{DAY_ID_SCHEMA}, fold int, actual double, baseline double, predicted double"
)


@dataclass(frozen=True)
class Fold:
    """The training and validation data for one fold."""

    training: Sample
    validation: DataFrame

    def error(self, fit: Callable[[Sample], FittedModel]) -> float:
        """Fit a new model on this fold and return its validation MSE on the original label scale."""
        return self.errors([fit(self.training)])[0]

    def errors(self, models: Sequence[FittedModel]) -> list[float]:
        """Compute each model's MSE in a single pass over the validation rows."""
        scored_df = self.validation
        prediction_cols = [f"predicted_{index}" for index in range(len(models))]
        for model, col_name in zip(models, prediction_cols, strict=True):
            scored_df = model.predict(scored_df, col_name)
        return list(
            scored_df.agg(
                *[mean_squared_error(LABEL, col_name) for col_name in prediction_cols]
            ).first()
        )


def build_expanding_folds(df: DataFrame, num_folds: int) -> list[Fold]:
    """Build expanding-window folds with ``DateFolds``. Return an empty list if there are too few dates."""
    folds = DateFolds.of(df, num_folds)
    jobs = [
        partial(Sample.of, df.where(folds.trains(fold_id))) for fold_id in folds.numbers
    ]
    samples = run_concurrently(df.sparkSession, jobs)
    return [
        Fold(sample, df.where(folds.validates(fold_id)))
        for fold_id, sample in enumerate(samples)
    ]


def hold_out_last_quarter(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into training and holdout sets, holding out the last 25% of distinct dates."""
    is_holdout = DateFolds.of(df, TUNING_FOLDS).validates(TUNING_FOLDS - 1)
    return df.where(~is_holdout), df.where(is_holdout)


def evaluate_walk_forward(
    df: DataFrame, estimator: Estimator, num_folds: int = EVALUATION_FOLDS
) -> list[float]:
    """Return the per-fold MSE of any MLlib estimator. In a ``Pipeline``, scalers and selectors are refitted too."""

    def fit(sample: Sample) -> FittedModel:
        return FittedModel(estimator.copy().fit(sample.standardized), sample.label)

    folds = build_expanding_folds(df, num_folds)
    return run_concurrently(
        df.sparkSession,
        [partial(fold.error, fit) for fold in folds],
        _max_parallel_fits(folds),
    )


def evaluate_ridge_walk_forward(
    daily_df: DataFrame, num_features: int, folds: DateFolds, alpha: float = RIDGE_ALPHA
) -> DataFrame:
    """Return the per-fold MSE of ridge regression on standardized ``VALUES_COL`` and of a training-mean baseline.

    The scaler, coefficients and errors are all derived from the pair sums of each block of dates, so one
    pass over the rows covers every fold. The size of the collected data depends only on the column and fold counts.
    """
    labeled_df = daily_df.withColumns(
        {"fold": folds.fold, VALUES_COL: F.concat(VALUES_COL, F.array(LABEL))}
    )
    sums_pdf = (
        compute_pair_sums(labeled_df, ["fold"], num_features + 1).toArrow().to_pandas()
    )
    fold_groups = sums_pdf.sort_values(["a", "b"]).groupby("fold")
    sums_by_fold = {
        fold_id: PairSums(*pairs[list(PairSums._fields)].to_numpy().T)
        for fold_id, pairs in fold_groups
    }
    results = []
    train_sums = sums_by_fold.get(TRAINING_ONLY)
    for fold_id in folds.numbers:
        val_sums = sums_by_fold[fold_id]
        results.append(
            (
                fold_id,
                int(train_sums.n[0]),
                int(val_sums.n[0]),
                *_compute_ridge_errors(train_sums, val_sums, alpha),
            )
        )
        train_sums = train_sums.merge(val_sums)
    return create_local_df(daily_df.sparkSession, results, _BENCHMARK_SCHEMA)


def backtest_ensemble(
    df: DataFrame,
    settings: dict[str, Hyperparameters],
    selector_params: Hyperparameters = SELECTOR,
    num_folds: int = EVALUATION_FOLDS,
) -> DataFrame:
    """Return each validation example with its ``fold`` and its ``actual``, ``baseline`` and ``predicted`` label.

    Scaling, feature selection and stacking are refitted for every fold.
    """

    def predict_fold(fold_id: int, fold: Fold) -> DataFrame:
        train_df, val_df = standardize_features(fold.training.rows, fold.validation)
        if selected_indices := important_positions(
            importances(replace(fold.training, rows=train_df), selector_params)
        ):
            train_df = keep_features(train_df, selected_indices)
            val_df = keep_features(val_df, selected_indices)
        extra_cols = {
            "fold": F.lit(fold_id),
            "actual": F.col(LABEL),
            "baseline": F.lit(fold.training.label.mean),
        }
        scored_df = fit_ensemble(checkpoint(train_df), settings).predict(val_df)
        return scored_df.withColumns(extra_cols).select(
            *DAY_ID_COLUMNS, *extra_cols, "predicted"
        )

    spark = df.sparkSession
    folds = build_expanding_folds(df, num_folds)
    jobs = [partial(predict_fold, fold_id, fold) for fold_id, fold in enumerate(folds)]
    return union(
        [
            create_local_df(spark, [], _BACKTEST_SCHEMA),
            *run_concurrently(spark, jobs, _max_parallel_fits(folds)),
        ]
    )


def _max_parallel_fits(folds: list[Fold]) -> int:
    return min((fold.training.fits_at_once for fold in folds), default=1)


def _compute_ridge_errors(
    train_sums: PairSums, val_sums: PairSums, alpha: float
) -> tuple[float, float]:
    (train_means, train_products), (val_means, val_products) = _pair_sums_to_matrices(
        train_sums
    ), _pair_sums_to_matrices(val_sums)
    sum_squares = np.diag(train_products)[:-1]
    scales = np.where(sum_squares > 0, np.sqrt(sum_squares / train_sums.n[0]), 1.0)
    regularized_gram = train_products[:-1, :-1] / np.outer(
        scales, scales
    ) + alpha * np.eye(len(scales))
    weights = (
        np.linalg.solve(regularized_gram, train_products[:-1, -1] / scales) / scales
    )

    def compute_mse(coefs: np.ndarray) -> float:
        residual_coefs = np.append(-coefs, 1.0)
        return float(
            residual_coefs @ val_products @ residual_coefs / val_sums.n[0]
            + (residual_coefs @ (val_means - train_means)) ** 2
        )

    return compute_mse(weights), compute_mse(np.zeros_like(weights))


def _pair_sums_to_matrices(sums: PairSums) -> tuple[np.ndarray, np.ndarray]:
    """Return the column means and the symmetric matrix of centered cross-products. Assumes no missing values."""
    num_cols = (math.isqrt(8 * len(sums.n) + 1) - 1) // 2
    a, b = np.triu_indices(num_cols)
    products = np.empty((num_cols, num_cols))
    products[a, b] = products[b, a] = sums.products
    return sums.mean_a[a == b], products
