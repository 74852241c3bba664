"""Test the linear algebra diagnostics against brute-force reference implementations."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from tests import brute_force, made_up
from tests.helpers import (
    assert_tables_equal,
    load_clean_days,
    load_clean_quotes,
    run_sql,
)
from tidemark import SeriesSpec, order_series
from tidemark.operators.binned_lowess import fit_binned_lag_curves
from tidemark.operators.lowess import lowess
from tidemark.operators.spectrum import periodogram, find_strongest_cycles
from tidemark.plans.exploration import explore
from tidemark.queries import diagnostics, diagnostics_sql, profiles_sql

pytestmark = pytest.mark.side_by_side


def test_partial_autocorrelation(spark, odd_tables, either_layout):
    rows = [
        (series_id, lag, len(quotes), pacf, 1.96 / len(quotes) ** 0.5)
        for series_id, quotes in load_clean_quotes(odd_tables).groupby("series_id")
        for lag, pacf in enumerate(
            brute_force.partial_autocorrelations(brute_force.filled(quotes.x))
        )
    ]
    expected = pd.DataFrame(rows, columns=["series_id", "lag", "n", "pacf", "band"])
    assert_tables_equal(
        diagnostics.partial_autocorrelation(spark, odd_tables), expected
    )


def test_lowess_lag_curves(spark, odd_tables):
    curves = []
    for _, days in load_clean_days(odd_tables).groupby("series_id"):
        for lag in range(1, 7):
            pairs = days.assign(
                lag=lag, x=days.to_predict.shift(lag), y=days.to_predict
            ).dropna(subset=["x", "y"])
            curves.append(
                pairs.assign(
                    smooth=brute_force.lowess(pairs.x.to_numpy(), pairs.y.to_numpy())
                )
            )
    assert_tables_equal(
        diagnostics.lowess_lag_curve(spark, odd_tables), pd.concat(curves)
    )


def test_lowess_edge_cases(spark, either_layout):
    rng = np.random.default_rng(0)
    noise = rng.normal(size=300)
    cases = {
        "bent": (noise, np.sin(noise) + rng.standard_cauchy(300) / 20),
        "far outliers": (
            np.append(noise[3:], [-40.0, 55.0, 56.0]),
            rng.normal(size=300),
        ),
        "two clusters": (
            np.arange(300) % 2 + noise * 1e-5,
            np.arange(300) % 2 + rng.normal(size=300),
        ),
        "few values": (noise.round(), rng.normal(size=300)),
        "mostly tied": (np.where(noise < 1, 0.5, noise), rng.normal(size=300)),
        "straight": (noise + 1_000, 3 * noise),
        "short": (noise[:10], noise[10:20]),
        "too short": (noise[:9], noise[:9]),
    }
    expected = pd.concat(
        pd.DataFrame(
            {
                "shape": name,
                "id": range(len(x)),
                "x": x,
                "y": y,
                "smooth": brute_force.lowess(x, y),
            }
        )
        for name, (x, y) in cases.items()
    )
    assert_tables_equal(
        lowess(spark.createDataFrame(expected), ["shape"], "id"), expected
    )


def test_binned_curves_approximate_exact_lowess_and_count_all_pairs(
    spark, either_layout
):
    rng, values = np.random.default_rng(1), [0.0]
    for shock in rng.normal(0, 0.4, 1_200):
        values.append(np.sin(2 * values[-1]) + shock)
    x = 100 + np.array(values)
    x[[300, 800]] *= 10
    series = order_series(
        spark.createDataFrame(pd.DataFrame({"t": range(len(x)), "x": x})),
        SeriesSpec((), ("t",)),
    )
    for lag, curve in (
        fit_binned_lag_curves(series, max_lag=2)
        .toPandas()
        .sort_values("point")
        .groupby("lag")
    ):
        errors = np.interp(x[:-lag], curve.x, curve.smooth) - brute_force.lowess(
            x[:-lag], x[lag:]
        )
        assert curve.n_pairs.sum() == len(x) - lag
        assert np.quantile(np.abs(errors), 0.99) < 0.03 * np.std(values)


def test_binned_curves_cover_all_series_with_lag_pairs(spark, odd_tables):
    curves = (
        diagnostics.lowess_long_series(spark, odd_tables)
        .toPandas()
        .groupby(["series_id", "lag"])
    )
    n_pairs = (
        run_sql(diagnostics_sql.AUTOCORRELATION, odd_tables)
        .to_pandas()
        .set_index(["series_id", "lag"])
        .n_pairs
    )
    assert curves.n_pairs.sum().to_dict() == n_pairs[n_pairs > 0].to_dict()
    assert all(
        np.isfinite(curve.smooth).all() == (n_pairs[key] >= 10) for key, curve in curves
    )


def test_periodogram_peaks_at_known_frequency(spark, either_layout):
    df = spark.range(1_009).selectExpr(
        "1 AS key", "id", "0.01 * id + sin(2 * pi() * 40 * id / 1009) AS x"
    )
    spectrum = periodogram(order_series(df, SeriesSpec(("key",), ("id",))))
    (peak,) = find_strongest_cycles(spectrum, ["key"], 1).collect()
    assert (peak.k, peak.power) == (40, pytest.approx(0.5, rel=0.01))


def test_seasonal_fit(spark, odd_tables, either_layout):
    series = [days for _, days in load_clean_days(odd_tables).groupby("series_id")]
    expected = pd.concat(
        days.assign(fitted=brute_force.predict_seasonal(days, days.t, days.dates))
        for days in series
    )
    expected["residual"] = expected.to_predict - expected.fitted
    assert expected.fitted.notna().any()
    assert_tables_equal(diagnostics.seasonal_fit(spark, odd_tables), expected)


def test_seasonal_coefficients_match_true_values(spark, tmp_path):
    dates = pd.bdate_range("2021-01-01", "2022-12-31")
    values = (
        3
        + 0.01 * np.arange(1, len(dates) + 1)
        - 2 * np.sin(4 * np.pi * (dates.dayofyear - 1) / 365)
    )
    rows = [(t, 1, *day) for t, day in enumerate(zip(dates.date, values, strict=True))]
    edge_case_rows = [
        (-1, 1, None, 9.0),
        (-2, 2, dates[0].date(), 1.0),
        (9_999, *rows[7][1:]),
    ]
    days = made_up.table(
        "row_id long, series_id long, dates date, to_predict double",
        rows + edge_case_rows,
    )
    actual = diagnostics.seasonal_coefficients(
        spark, made_up.write_tables(tmp_path, {"train_days": days})
    ).collect()
    expected = {"const": 3, "t": 0.01, "sin_2": -2}
    assert len(actual) == 18
    assert [row.coefficient for row in actual] == pytest.approx(
        [expected.get(row.term, 0) for row in actual], abs=1e-9
    )


def test_seasonal_forecast(spark, odd_tables, either_layout):
    assert_tables_equal(
        diagnostics.seasonal_forecast(spark, odd_tables), seasonal_forecasts(odd_tables)
    )


def test_seasonal_forecast_drops_linearly_dependent_terms(spark, tmp_path):
    dates = pd.bdate_range("2015-01-01", periods=900).date
    rows = [
        (t, 1, date, np.cos(t) if t % 5 in (1, 3) else None)
        for t, date in enumerate(dates)
    ]
    days = made_up.table(
        "row_id long, series_id long, dates date, to_predict double", rows
    )
    input_dir = made_up.write_tables(tmp_path, {"train_days": days, "test_days": days})
    assert_tables_equal(
        diagnostics.seasonal_forecast(spark, input_dir), seasonal_forecasts(input_dir)
    )


def test_seasonal_backtest(spark, odd_tables, either_layout):
    rows = []
    for series_id, days in load_clean_days(odd_tables).groupby("series_id"):
        fold_size = len(days) // 4
        for fold in range(3 if fold_size else 0):
            start = len(days) - (3 - fold) * fold_size
            train, holdout = days.iloc[:start], days.iloc[
                start : start + fold_size
            ].dropna(subset="to_predict")
            predictions = (
                brute_force.predict_seasonal(train, holdout.t, holdout.dates),
                train.to_predict.mean(),
            )
            rows.append(
                (
                    series_id,
                    fold,
                    len(holdout),
                    *[((holdout.to_predict - p) ** 2).mean() for p in predictions],
                )
            )
    expected = pd.DataFrame(
        rows, columns=["series_id", "fold", "n_scored", "mse", "baseline_mse"]
    )
    assert expected.mse.notna().any()
    assert_tables_equal(
        diagnostics.seasonal_backtest(spark, odd_tables), expected, 1e-12
    )


def test_explore_summarizes_all_series_and_writes_output_tables(
    spark, odd_tables, store, either_layout
):
    raw = {
        split: pd.read_parquet(f"{odd_tables}/{split}_days.parquet")
        for split in ("train", "test")
    }
    expected = pd.DataFrame(
        {
            f"{split}_rows": days.groupby("series_id").size()
            for split, days in raw.items()
        }
    )
    for split, days in raw.items():
        expected[f"{split}_missing"] = (
            days.drop(columns="dates").isna().sum(axis=1).groupby(days.series_id).sum()
        )
    pairs = run_sql(profiles_sql.HIGH_CORRELATION_PAIRS, odd_tables).to_pandas()
    expected = expected.assign(high_pairs=pairs.series_id.value_counts()).fillna(0)
    spectrum = (
        run_sql(diagnostics_sql.PERIODOGRAM, odd_tables)
        .to_pandas()
        .query("k > 0 and power > 1e-12")
    )
    expected["peak_frequency"] = (
        spectrum.sort_values("power").groupby("series_id").frequency.last()
    )
    for series_id, days in load_clean_days(odd_tables).groupby("series_id"):
        x = brute_force.filled(days.to_predict)
        expected.loc[series_id, ["trend_slope", "lag1_r", "pacf_2", "seasonal_mse"]] = [
            np.polyfit(days.t, x, 1)[0] if len(x) > 1 else np.nan,
            np.corrcoef(x[1:], x[:-1])[0, 1] if np.ptp(x) else np.nan,
            brute_force.partial_autocorrelations(x)[2],
            (
                (
                    days.to_predict
                    - brute_force.predict_seasonal(days, days.t, days.dates)
                )
                ** 2
            ).mean(),
        ]
    assert_tables_equal(
        explore(spark, odd_tables, store.root), expected.reset_index(), 1e-12
    )
    assert_tables_equal(
        store.read("column_statistics"),
        run_sql(profiles_sql.DESCRIBE_COLUMNS, odd_tables),
    )
    assert_tables_equal(store.read("seasonal_forecast"), seasonal_forecasts(odd_tables))
    assert store.read("trend").where("moving_average IS NOT NULL").count() > 0
    curve = store.read("lag_curves").where("series_id = 2 AND lag = 6").toPandas()
    np.testing.assert_allclose(
        curve.smooth,
        brute_force.lowess(curve.x.to_numpy(), curve.y.to_numpy()),
        atol=1e-8,
    )
    cols = {
        *run_sql(profiles_sql.PRUNE_CORRELATED, odd_tables)
        .to_pandas()
        .query("not dropped")
        .feature,
        "to_predict",
    }
    assert set(
        store.read("pruned_correlation_matrix").select("col_a", "col_b").collect()
    ) == set(product(cols, cols))


def seasonal_forecasts(input_dir: str) -> pd.DataFrame:
    steps, forecasts = np.arange(1, 361), []
    for series_id, days in load_clean_days(input_dir).groupby("series_id"):
        dates = pd.bdate_range(
            days.dates.max() + pd.Timedelta(days=1), periods=len(steps)
        ).date
        forecast = brute_force.predict_seasonal(days, len(days) + steps, dates)
        forecasts.append(
            pd.DataFrame(
                {
                    "series_id": series_id,
                    "step": steps,
                    "dates": dates,
                    "forecast": forecast,
                }
            )
        )
    return pd.concat(forecasts)
