"""Per-series seasonal regression with a linear trend, a five-row cycle and six yearly harmonics."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import (
    business_day_from_number,
    business_day_number,
    yearly_harmonics,
)
from tidemark.functions.statistics import mean_squared_error
from tidemark.operators.folds import TUNING_FOLDS, assign_fold
from tidemark.operators.regression import fit_least_squares, predict_linear
from tidemark.operators.series import SeriesFrame

CYCLE_LENGTH = 5
HARMONICS = 6
HORIZON_DAYS = 360

# Separating trend from seasonality requires at least a year of labelled dates.
MIN_DATES = 261

SEASONAL_TERMS = (
    *(f"cycle_{j}" for j in range(1, CYCLE_LENGTH)),
    *(f"{wave}_{k}" for k in range(1, HARMONICS + 1) for wave in ("sin", "cos")),
)
REGRESSORS = ("const", "t", *SEASONAL_TERMS)


@dataclass(frozen=True)
class SeasonalModel:
    """Seasonal model for one value column of daily series. The time index ``t`` is the 1-based row number."""

    series: SeriesFrame
    value: str

    @classmethod
    def of(cls, series: SeriesFrame, value: str) -> "SeasonalModel":
        return cls(series.select(value).numbered("t", start=1).materialized(), value)

    def coefficients(self) -> DataFrame:
        """Fit the ``coefficients`` of ``REGRESSORS`` for each series with at least ``MIN_DATES`` labelled dates."""
        return self._fit(self.series.rows, self.series.keys)

    def fitted(self, coefficients_df: DataFrame) -> DataFrame:
        """Return every row with its ``fitted`` value and ``residual``, both null for series without coefficients."""
        design_df = with_regressors(self.series.join(coefficients_df).rows, self._day)
        fitted_df = design_df.withColumn("fitted", predict_linear(REGRESSORS))
        residual = (F.col(self.value) - F.col("fitted")).alias("residual")
        return fitted_df.select(
            *self.series.keys, *self.series.spec.order, self.value, "fitted", residual
        )

    def forecast(
        self, coefficients_df: DataFrame, horizon: int = HORIZON_DAYS
    ) -> DataFrame:
        """Return the ``forecast`` for each business-day ``step`` after each series' last date, up to ``horizon``."""
        keys = self.series.keys
        future_df = _generate_future_days(
            _get_series_ends(self.series).join(coefficients_df, keys, "left"),
            self._day,
            horizon,
        )
        forecast = predict_linear(REGRESSORS).alias("forecast")
        return with_regressors(future_df, self._day).select(
            *keys, "step", self._day, forecast
        )

    def backtest(self, n_folds: int = TUNING_FOLDS) -> DataFrame:
        """Refit per series and expanding-window ``fold``, returning ``mse`` and the training-mean ``baseline_mse``."""
        keys = self.series.keys
        value = F.col(self.value)
        fold = F.col("fold")
        series = self.series.with_totals(_n=F.count("*"))
        series = series.with_columns(
            {"fold": assign_fold(F.col("t") - 1, F.col("_n"), n_folds)}
        )
        later_folds = F.explode(F.sequence(fold + 1, F.lit(n_folds - 1)))
        train_df = series.rows.where(fold < n_folds - 1).withColumn("fold", later_folds)
        means_df = train_df.groupBy(*keys, "fold").agg(F.avg(value).alias("mean"))
        fits_by_fold = F.map_from_entries(
            F.collect_list(F.struct("fold", F.struct("mean", "coefficients")))
        )
        fits_df = means_df.join(
            self._fit(train_df, [*keys, "fold"]), [*keys, "fold"], "left"
        )
        validation_df = series.join(
            fits_df.groupBy(*keys).agg(fits_by_fold.alias("_fits"))
        ).rows.where(fold >= 0)
        return (
            with_regressors(
                validation_df.withColumn("_fit", F.col("_fits")[fold]), self._day
            )
            .withColumn("_predicted", predict_linear(REGRESSORS, "_fit.coefficients"))
            .groupBy(*keys, "fold")
            .agg(
                F.count(value).alias("n_scored"),
                mean_squared_error(value, "_predicted").alias("mse"),
                mean_squared_error(value, "_fit.mean").alias("baseline_mse"),
            )
        )

    @property
    def _day(self) -> str:
        return self.series.spec.order[0]

    def _fit(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        labelled_df = df.where(F.col(self.value).isNotNull())
        date_counts_df = labelled_df.groupBy(*keys).agg(
            F.count_distinct(self._day).alias("_dates")
        )
        coefficients_df = fit_least_squares(
            with_regressors(labelled_df, self._day), keys, REGRESSORS, self.value
        )
        return coefficients_df.join(
            date_counts_df.where(F.col("_dates") >= MIN_DATES), list(keys), "left_semi"
        )


def with_regressors(df: DataFrame, date_col: str) -> DataFrame:
    """Add the ``REGRESSORS`` to rows that have a date and ``t``. The cycle is based on ``t``, not the weekday."""
    cycle_dummies = {
        f"cycle_{j}": F.expr(f"int((t - 1) % {CYCLE_LENGTH} = {j})")
        for j in range(1, CYCLE_LENGTH)
    }
    return df.withColumns(
        {"const": F.lit(1)} | cycle_dummies | yearly_harmonics(date_col, HARMONICS)
    )


def build_seasonal_design(
    series: SeriesFrame, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Build the design matrix for each series' existing rows and its next ``horizon`` business days."""
    date_col = series.spec.order[0]
    future_df = _generate_future_days(
        _get_series_ends(series), date_col, horizon
    ).select(*series.keys, date_col, "t")
    return with_regressors(
        series.numbered("t", start=1).rows.unionByName(
            future_df, allowMissingColumns=True
        ),
        date_col,
    )


def _get_series_ends(series: SeriesFrame) -> DataFrame:
    last_day = business_day_number(F.max(series.spec.order[0]))
    return series.rows.groupBy(*series.keys).agg(
        F.count("*").alias("_last_t"), last_day.alias("_last_day")
    )


def _generate_future_days(
    series_ends_df: DataFrame, date_col: str, horizon: int
) -> DataFrame:
    steps_df = series_ends_df.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    )
    return steps_df.withColumns(
        {
            date_col: business_day_from_number(F.expr("_last_day + step")),
            "t": F.expr("_last_t + step"),
        }
    )
