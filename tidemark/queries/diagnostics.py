"""Trend, autocorrelation, spectral and seasonality diagnostics for quote series and daily label series."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import calendar, dependence, seasonal, spectrum
from tidemark.operators.binned_lowess import fit_binned_lag_curves
from tidemark.operators.cleaning import (
    DAY_ID_COLUMNS,
    LABEL,
    build_day_series,
    get_input_columns,
    build_quote_series,
)
from tidemark.operators.filling import fill_gaps
from tidemark.operators.lowess import lowess
from tidemark.operators.resampling import daily_closes
from tidemark.operators.reshaping import melt
from tidemark.operators.series import SeriesFrame
from tidemark.plans.exploration import explore
from tidemark.session import materialize, new_scratch_path
from tidemark.sources.tables import read_days, read_table


def linear_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear trend per series and return each quote with its trend value and residual."""
    return dependence.with_linear_trend(_read_quote_series(spark, folder)).rows.drop(
        "n"
    )


def autocorrelation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the autocorrelation of each series' price at lags of 1 to 6 quotes."""
    return dependence.autocorrelation(_read_quote_series(spark, folder))


def partial_autocorrelation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the partial autocorrelation of the imputed price at lags 1 to 6, with the 95% confidence band."""
    return dependence.partial_autocorrelation(
        fill_gaps(_read_quote_series(spark, folder), ["x"])
    )


def lowess_long_series(spark: SparkSession, folder: str) -> DataFrame:
    """Fit approximate robust LOWESS curves of the price against lags 1 to 6, with a few dozen points per curve."""
    return fit_binned_lag_curves(_read_quote_series(spark, folder))


def dominant_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three strongest cycles in each series' daily closes and the share of variance each explains."""
    power_spectrum = spectrum.periodogram(
        daily_closes(read_table(spark, folder, "quotes")), "close"
    )
    variance = F.sum("power").over(Window.partitionBy("series_id"))
    variance_shares = power_spectrum.withColumn(
        "variance_share", F.try_divide("power", variance)
    )
    return spectrum.find_strongest_cycles(variance_shares, ["series_id"], 3).selectExpr(
        "series_id",
        "peak_rank",
        "k",
        "frequency",
        "n / k AS period_days",
        "power",
        "variance_share",
    )


def calendar_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Monday, Friday, turn-of-month and month-of-year effects on each series' mean label."""
    return calendar.calendar_effects(_read_label_series(spark, folder), LABEL)


def lag_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a simple linear regression of the label on each of its lags 1 to 3, per series."""
    return dependence.fit_lag_regression(_read_label_series(spark, folder), LABEL)


def standardized_lag_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each label and its lags 1 to 6 as per-series z-scores, so that lag plots share a scale."""
    pairs = materialize(
        dependence.build_lagged_pairs(_read_label_series(spark, folder), LABEL)
    )
    return dependence.standardize_pairs(pairs, ["series_id"]).select(
        *DAY_ID_COLUMNS, "lag", "x", "y"
    )


def cross_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate each series' label with every feature lagged by 1 to 6 days, to find leading indicators."""
    daily_df = read_days(spark, folder)
    input_columns = get_input_columns(daily_df)
    return dependence.compute_cross_correlation(
        build_day_series(daily_df, [LABEL], input_columns), input_columns, LABEL
    )


def lowess_lag_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Fit exact robust LOWESS curves of each series' label against lags 1 to 6, to check for nonlinearity."""
    pairs = dependence.build_lagged_pairs(
        _read_label_series(spark, folder), LABEL
    ).dropna(subset=["x", "y"])
    return lowess(pairs, ["series_id", "lag"], "row_id").select(
        "row_id", "series_id", "lag", "x", "y", "smooth"
    )


def periodogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the power spectrum of each series' imputed, detrended label."""
    return spectrum.periodogram(
        fill_gaps(_read_label_series(spark, folder), [LABEL]), LABEL
    ).drop("n")


def cycle_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each series' label variance into annual to semiweekly frequency bands, to help select seasonal terms."""
    power_spectrum = spectrum.periodogram(
        fill_gaps(_read_label_series(spark, folder), [LABEL]),
        LABEL,
        spectrum.BUSINESS_DAYS_PER_YEAR,
    )
    return spectrum.sum_power_by_named_cycle(power_spectrum, ["series_id"])


def seasonal_design(spark: SparkSession, folder: str) -> DataFrame:
    """Build a reusable design matrix of trend, weekly and yearly terms for each series' history and next 360 business days."""
    design_matrix = seasonal.build_seasonal_design(
        build_day_series(read_days(spark, folder))
    )
    return design_matrix.select(
        "series_id", "t", "row_id", "dates", "const", *seasonal.SEASONAL_TERMS
    )


def seasonal_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trend, weekly and yearly coefficients for each series with at least a year of labelled dates."""
    coefficients = seasonal.SeasonalModel.of(
        _read_label_series(spark, folder), LABEL
    ).coefficients()
    terms = melt(coefficients, ["series_id"], seasonal.REGRESSORS, "coefficients")
    return terms.selectExpr("series_id", "feature AS term", "x AS coefficient")


def seasonal_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each daily label with the fitted value and residual from its series' seasonal model."""
    model = seasonal.SeasonalModel.of(_read_label_series(spark, folder), LABEL)
    return model.fitted(model.coefficients()).select(
        *DAY_ID_COLUMNS, LABEL, "fitted", "residual"
    )


def seasonal_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the next 360 business days of each series with its seasonal model."""
    model = seasonal.SeasonalModel.of(_read_label_series(spark, folder), LABEL)
    return model.forecast(model.coefficients())


def seasonal_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the seasonal model's out-of-sample error with a mean baseline on three expanding-window folds."""
    return seasonal.SeasonalModel.of(
        _read_label_series(spark, folder), LABEL
    ).backtest()


def exploration_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the exploration job and return its per-series summary."""
    return explore(spark, folder, new_scratch_path(spark, "exploration"))


def _read_quote_series(spark: SparkSession, folder: str) -> SeriesFrame:
    return build_quote_series(read_table(spark, folder, "quotes"))


def _read_label_series(spark: SparkSession, folder: str) -> SeriesFrame:
    return build_day_series(read_days(spark, folder), [LABEL])
