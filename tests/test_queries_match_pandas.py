"""Cross-check against pandas the queries that are otherwise tested only against their SQL versions."""

import numpy as np
import pandas as pd
import pytest

from tests import brute_force, made_up
from tests.helpers import assert_tables_equal, load_clean_days, load_clean_quotes
from tidemark.operators.features import Engineering, feature_table
from tidemark.operators.matrix_indicators import LookBacks
from tidemark.sources.tables import read_days

pytestmark = pytest.mark.side_by_side

CALENDAR_FLAGS = "is_first_week is_last_week is_monday is_friday is_january is_december is_quarter_end_month".split()


def group_by_series(folder: str):
    return load_clean_days(folder).groupby("series_id")


def expected_calendars(folder: str) -> pd.DataFrame:
    return pd.concat(
        brute_force.add_calendar_features(days) for _, days in group_by_series(folder)
    )


def calendar_gaps(folder: str):
    for series_id, dates in (
        pd.concat([load_clean_days(folder), load_clean_days(folder, "test")])
        .groupby("series_id")
        .dates
    ):
        business_days = sorted({day for day in dates if day.weekday() < 5})
        for gap in (
            pd.bdate_range(*pair)[1:-1].date
            for pair in zip(business_days, business_days[1:], strict=False)
        ):
            if len(gap):
                yield series_id, gap[0], gap[-1], len(gap)


def calendar_effects(folder: str):
    for series_id, days in expected_calendars(folder).groupby("series_id"):
        for flag in CALENDAR_FLAGS:
            on = days.to_predict[days[flag] == 1]
            off = days.to_predict[days[flag] == 0]
            yield series_id, flag, on.count(), on.mean(), off.count(), off.mean(), on.mean() - off.mean()


def expected_quote_indicators(folder: str) -> pd.DataFrame:
    def add_indicators(quotes: pd.DataFrame) -> pd.DataFrame:
        window = quotes.x.rolling(261, center=True, min_periods=0)
        average = window.mean().where(window.count() >= 183)
        return quotes.assign(
            **brute_force.indicators(quotes.x),
            n_values=window.count(),
            moving_average=average,
        )

    return pd.concat(
        add_indicators(quotes)
        for _, quotes in load_clean_quotes(folder).groupby("series_id")
    )


def expected_snapshots(folder: str) -> pd.DataFrame:
    latest = (
        expected_quote_indicators(folder)
        .dropna(subset="x")
        .groupby("series_id")
        .tail(1)
    )
    conditions = [
        latest.x > latest.bb_upper,
        latest.x < latest.bb_lower,
        latest.bb_upper.notna(),
    ]
    return latest.assign(
        band_side=np.select(conditions, ["above", "below", "inside"], None)
    )


def daily_closes(folder: str):
    quotes = (
        load_clean_quotes(folder).dropna(subset="x").query("quoted_at.dt.weekday < 5")
    )
    for series_id, series_quotes in quotes.set_index("quoted_at").groupby("series_id"):
        days = series_quotes.x.resample("B").agg(["count", "last"]).ffill()
        yield from (
            (series_id, day.date(), count, close)
            for day, count, close in days.itertuples()
        )


def lagged_pairs(
    days: pd.DataFrame, column: str, lag: int
) -> tuple[pd.Series, pd.Series]:
    pairs = days.assign(earlier=days[column].shift(lag)).dropna(
        subset=["earlier", "to_predict"]
    )
    return pairs.earlier, pairs.to_predict


def lag_lines(folder: str):
    for series_id, days in group_by_series(folder):
        for lag in (1, 2, 3):
            x, y = lagged_pairs(days, "to_predict", lag)
            yield series_id, lag, len(x), *(
                np.polyfit(x, y, 1) if x.nunique() > 1 else (None, None)
            )


def expected_cross_correlations(folder: str):
    for series_id, days in group_by_series(folder):
        for feature, lag in (
            (feature, lag) for feature in made_up.INPUT_COLUMNS for lag in range(1, 7)
        ):
            x, y = lagged_pairs(days, feature, lag)
            yield series_id, feature, lag, len(x), (
                x.corr(y) if min(x.nunique(), y.nunique()) > 1 else None
            )


def splits(folder: str):
    for series_id, days in group_by_series(folder):
        for n_splits, size in (
            (n_splits, len(days) // (n_splits + 1)) for n_splits in (3, 5)
        ):
            for fold in range(n_splits if size else 0):
                start = len(days) - (n_splits - fold) * size
                yield series_id, n_splits, fold, start, size, *days.dates.iloc[
                    [start - 1, start, start + size - 1]
                ]


def load_labels_and_forecasts(folder: str) -> tuple[pd.Series, pd.DataFrame]:
    days, submissions = (
        pd.read_parquet(f"{folder}/{name}.parquet")
        .dropna(subset="dates")
        .replace([np.inf, -np.inf], np.nan)
        for name in ("train_days", "submissions")
    )
    labels = (
        days.sort_values("row_id")
        .groupby(["series_id", "dates"])
        .to_predict.last()
        .dropna()
    )
    latest = submissions.sort_values("entry_id").drop_duplicates(
        ["model_tag", "series_id", "dates"], keep="last"
    )
    return labels, latest.pivot(
        index=["series_id", "dates"], columns="model_tag", values="predicted"
    )


def expected_fold_errors(folder: str):
    labels, forecasts = load_labels_and_forecasts(folder)
    for series_id, series_labels in labels.groupby("series_id"):
        validation_labels = series_labels.tail(5 * (len(series_labels) // 6))
        for tag in forecasts:
            squared_errors = (
                forecasts[tag].reindex(validation_labels.index) - validation_labels
            ) ** 2
            folds = (
                squared_errors.groupby(np.repeat(range(5), len(series_labels) // 6))
                .agg(["count", "mean"])
                .dropna()
            )
            summary = folds["mean"].mean(), folds["mean"].std(ddof=0)
            yield from (
                (tag, series_id, *fold, *summary) for fold in folds.itertuples()
            )


def expected_blended_forecasts(folder: str):
    labels, forecasts = load_labels_and_forecasts(folder)
    forecasts = forecasts[["3.1", "3.10", "4.0"]].dropna()
    labels = labels.reindex(forecasts.index)
    scaled = (forecasts - labels.mean()) / labels.std(ddof=0)
    has_label = labels.notna()
    weights = brute_force.fit_ridge(
        scaled[has_label].to_numpy(),
        (labels[has_label] - labels.mean()) / labels.std(ddof=0),
    )
    return (
        (labels.mean() + labels.std(ddof=0) * (scaled[~has_label] @ weights))
        .reset_index()
        .to_numpy()
        .tolist()
    )


@pytest.mark.parametrize("backward", [True, False])
def test_custom_lookbacks_can_exceed_block_size(
    spark, odd_tables, either_layout, backward
):
    lookbacks = {
        "lags": (7, 150),
        "rolling": (2, 100),
        "volatility": (10, 128),
        "zscore": (),
    }
    base_cols = ["features_0", "features_2"]
    tables = [
        brute_force.build_feature_table(days, base_cols, backward, **lookbacks)
        for _, days in group_by_series(odd_tables)
    ]
    expected = pd.concat(tables)
    actual = feature_table(
        read_days(spark, odd_tables),
        Engineering(LookBacks(**lookbacks), backward),
        set(base_cols),
    )
    assert "lag_150" in actual.columns and "zscore_5d" not in actual.columns
    assert_tables_equal(actual, expected.dropna(subset="to_predict"))
