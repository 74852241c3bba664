"""Evaluate and blend forecasts submitted by external models.

Labels and forecasts are first deduplicated by series and date. After that, the size of each series is
bounded by its date range, regardless of how many duplicates were ingested.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import finite_or_null, total
from tidemark.functions.statistics import correlation, mean_squared_error
from tidemark.operators.cleaning import LABEL, require_label
from tidemark.operators.folds import EVALUATION_FOLDS, assign_fold
from tidemark.operators.regression import fit_ridge_blend
from tidemark.operators.reshaping import melt
from tidemark.session import materialize

_DAY_KEYS = ["series_id", "dates"]


def get_latest_labels(daily_df: DataFrame) -> DataFrame:
    """Return the latest finite label for each series and date."""
    labelled = require_label(daily_df).where(
        F.col("dates").isNotNull() & finite_or_null(LABEL).isNotNull()
    )
    return labelled.groupBy(*_DAY_KEYS).agg(F.max_by(LABEL, "row_id").alias(LABEL))


def get_latest_forecasts(submissions: DataFrame) -> DataFrame:
    """Return the latest forecast for each model, series and date, dropping it if it is not finite."""
    grouped = submissions.where("dates IS NOT NULL").groupBy("model_tag", *_DAY_KEYS)
    return grouped.agg(
        finite_or_null(F.max_by("predicted", "entry_id")).alias("predicted")
    ).dropna(subset="predicted")


def compute_fold_errors(
    submissions: DataFrame, daily_df: DataFrame, num_folds: int = EVALUATION_FOLDS
) -> DataFrame:
    """Compute ``mse`` per model, series and fold, with its mean and standard deviation across folds.

    The validation folds are the last blocks of each series' labelled dates.
    """
    series_window = Window.partitionBy("series_id")
    position = F.row_number().over(series_window.orderBy("dates")) - 1
    labels = get_latest_labels(daily_df).withColumns(
        {"_position": position, "_n": F.count("*").over(series_window)}
    )
    validation_df = labels.withColumn(
        "fold", assign_fold(F.col("_position"), F.col("_n"), num_folds)
    ).where("fold >= 0")
    errors = (
        get_latest_forecasts(submissions)
        .join(validation_df, _DAY_KEYS)
        .groupBy("model_tag", "series_id", "fold")
        .agg(
            F.count("*").alias("n_scored"),
            mean_squared_error(LABEL, "predicted").alias("mse"),
        )
    )
    model_window = Window.partitionBy("model_tag", "series_id")
    return errors.withColumns(
        {
            "mean_mse": F.avg("mse").over(model_window),
            "std_mse": F.stddev_pop("mse").over(model_window),
        }
    )


def fit_blend_weights(
    submissions: DataFrame, daily_df: DataFrame, model_tags: Sequence[str]
) -> DataFrame:
    """Fit a ridge ``weight`` per series and ``model_tag`` on the ``n_days`` labelled days covered by all models."""
    labelled = _pivot_forecasts(submissions, model_tags).join(
        get_latest_labels(daily_df), _DAY_KEYS
    )
    blends = fit_ridge_blend(
        labelled, ["series_id"], _forecast_columns(model_tags), LABEL
    )
    weights = melt(blends, ["series_id", "n"], model_tags, "weights")
    return weights.selectExpr(
        "series_id", "feature AS model_tag", "n AS n_days", "x AS weight"
    )


def compute_forecast_agreement(
    submissions: DataFrame, model_tags: Sequence[str]
) -> DataFrame:
    """Compare each pair of models per series over the ``n_days`` covered by all the given models.

    ``r`` is their correlation; ``mean_gap`` and ``rms_gap`` summarise the first forecast minus the second.
    """
    pairs = [
        F.struct(
            F.lit(tag_a).alias("model_a"),
            F.lit(tag_b).alias("model_b"),
            F.col(a).alias("a"),
            F.col(b).alias("b"),
        )
        for (tag_a, a), (tag_b, b) in combinations(
            zip(model_tags, _forecast_columns(model_tags), strict=True), 2
        )
    ]
    pairs_df = _pivot_forecasts(submissions, model_tags).select(
        "series_id", F.inline(F.array(*pairs))
    )
    return pairs_df.groupBy("series_id", "model_a", "model_b").agg(
        F.count("*").alias("n_days"),
        correlation("a", "b").alias("r"),
        F.avg(F.col("a") - F.col("b")).alias("mean_gap"),
        F.sqrt(mean_squared_error("a", "b")).alias("rms_gap"),
    )


def blend_forecasts(
    submissions: DataFrame, daily_df: DataFrame, model_tags: Sequence[str]
) -> DataFrame:
    """Fit one blend on all labelled days and predict the unlabelled ones. Predictions are null if no labels exist."""
    columns = _forecast_columns(model_tags)
    joined_df = materialize(
        _pivot_forecasts(submissions, model_tags).join(
            get_latest_labels(daily_df), _DAY_KEYS, "left"
        )
    )
    blend = fit_ridge_blend(
        joined_df.where(F.col(LABEL).isNotNull()), [], columns, LABEL
    ).first()
    prediction = F.lit(None).cast("double")
    if blend.n:
        terms = [
            (F.col(name) - blend.mean) * weight
            for name, weight in zip(columns, blend.weights, strict=True)
        ]
        prediction = total(terms) + blend.mean
    return joined_df.where(F.col(LABEL).isNull()).select(
        "series_id", F.col("dates").alias("id"), prediction.alias(LABEL)
    )


def _forecast_columns(model_tags: Sequence[str]) -> list[str]:
    return [f"_model_{index}" for index in range(len(model_tags))]


def _pivot_forecasts(submissions: DataFrame, model_tags: Sequence[str]) -> DataFrame:
    """Pivot the latest forecasts to one column per model, keeping only days where all of them are finite."""
    tag_col = F.col("model_tag")
    latest_forecasts = [
        finite_or_null(
            F.max_by("predicted", F.when(tag_col == tag, F.col("entry_id")))
        ).alias(name)
        for tag, name in zip(model_tags, _forecast_columns(model_tags), strict=True)
    ]
    return (
        submissions.where(tag_col.isin(*model_tags) & F.col("dates").isNotNull())
        .groupBy(*_DAY_KEYS)
        .agg(*latest_forecasts)
        .dropna()
    )
