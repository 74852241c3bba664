"""Brute-force reference implementations for results that cannot be expressed in SQL."""

import csv
import datetime as dt
import math
import re
import statistics
from itertools import pairwise

import numpy as np
import pandas as pd

RIDGE_ALPHA = 0.896002688408722
PERIOD_EDGES = "is_month_start", "is_month_end", "is_quarter_start", "is_quarter_end"


def filled(values: pd.Series) -> np.ndarray:
    return values.ffill().bfill().fillna(0).to_numpy()


def add_calendar_features(days: pd.DataFrame) -> pd.DataFrame:
    """Add all calendar feature columns to the date-ordered rows of one series."""
    date_parts = pd.to_datetime(days.dates).dt
    row_in_year, row_in_month = (
        days.groupby(period).cumcount() + 1
        for period in (date_parts.year, date_parts.to_period("M"))
    )
    integer_features = {
        "year": date_parts.year,
        **{name: getattr(date_parts, name) for name in PERIOD_EDGES},
        **dict.fromkeys(("fin_day_of_year", "trading_day_of_year"), row_in_year),
        "day_of_month": date_parts.day,
        "trading_day_of_month": row_in_month,
        "is_first_week": row_in_month <= 5,
        "is_last_week": row_in_month >= 16,
        "is_monday": date_parts.weekday == 0,
        "is_friday": date_parts.weekday == 4,
        "is_january": date_parts.month == 1,
        "is_december": date_parts.month == 12,
        "is_quarter_end_month": date_parts.month % 3 == 0,
    }
    phases = {
        "weekday": date_parts.weekday / 5,
        "day": date_parts.day / 21,
        "fin_day_of_year": row_in_year / 260,
    }
    phases |= {
        "week": date_parts.isocalendar().week.astype(int) / 52,
        "month": date_parts.month / 12,
        "quarter": date_parts.quarter / 4,
    }
    cyclical_features = {
        f"{name}_{trig_fn.__name__}": trig_fn(2 * np.pi * phases[name])
        for name in phases
        for trig_fn in (np.sin, np.cos)
    }
    return days.assign(
        **pd.DataFrame(integer_features).astype(int),
        **cyclical_features,
        trading_year_percentile=row_in_year / 260,
    )


def indicators(
    x: pd.Series,
    lags=(1, 2, 5),
    rolling=(3, 5),
    volatility=(5, 21, 63),
    zscore=(5, 21, 63),
) -> pd.DataFrame:
    """Compute the technical indicators of one series, leaving missing values unfilled.

    Each rolling window is aggregated from scratch so that constant windows give exact results.
    """

    def rolling_mean(values: pd.Series, n: int) -> pd.Series:
        return values.rolling(n).apply(statistics.mean, raw=True)

    def rolling_std(values: pd.Series, n: int) -> pd.Series:
        return values.rolling(n).apply(
            lambda window: np.std(window - window[0], ddof=1), raw=True
        )

    change = x.diff().fillna(0)
    direction = np.sign(x.diff())
    ffilled = x.ffill()
    macd = x.ewm(span=12, adjust=False).mean() - x.ewm(span=26, adjust=False).mean()
    volatilities = {
        n: rolling_std(ffilled / ffilled.shift() - 1, n) * 252**0.5 for n in volatility
    }
    bb_middle = rolling_mean(x, 20)
    bb_offset = 2 * rolling_std(x, 20)
    columns = {
        "x": x,
        "rsi_14": 100
        - 100
        / (
            1
            + rolling_mean(change.clip(lower=0), 14)
            / (rolling_mean(-change.clip(upper=0), 14) + 1e-8)
        ),
        "macd": macd,
        "macd_signal": macd.ewm(span=9, adjust=False).mean(),
        "bb_upper": bb_middle + bb_offset,
        "bb_lower": bb_middle - bb_offset,
        "bb_width": 2 * bb_offset / (bb_middle + 1e-8),
        **{f"roc_{k}": (ffilled / ffilled.shift(k) - 1) * 100 for k in (5, 21)},
        **{f"volatility_{n}d": vol for n, vol in volatilities.items()},
        **{
            f"vol_ratio_{a}_{b}": volatilities[a] / (volatilities[b] + 1e-8)
            for a, b in pairwise(volatilities)
        },
        **{
            f"zscore_{n}d": (x - rolling_mean(x, n)) / (rolling_std(x, n) + 1e-8)
            for n in zscore
        },
        "direction": direction,
        "streak": direction.ne(direction.shift()).cumsum(),
        "up_days": direction.rolling(3).sum().eq(3).astype(int),
        "down_days": direction.rolling(3).sum().eq(-3).astype(int),
        "log_diff": np.log((x + 1e-6).where(x + 1e-6 > 0)).diff(),
        **{f"lag_{k}": x.shift(k) for k in lags},
        **{f"roll_mean_{n}": rolling_mean(x, n) for n in rolling},
        **{f"roll_std_{n}": rolling_std(x, n) for n in rolling},
    }
    return pd.DataFrame(columns).replace([np.inf, -np.inf], np.nan)


def build_feature_table(
    days: pd.DataFrame, base_columns: list[str], backward: bool = True, **lookbacks
) -> pd.DataFrame:
    """Build the feature table of one date-ordered series, with one row per base column and day."""
    days = add_calendar_features(
        days.assign(to_predict=filled(days.to_predict)) if backward else days
    )
    tables = []
    for base_column in base_columns:
        indicator_df = indicators(days[base_column].astype(float), **lookbacks).ffill()
        tables.append(
            days.assign(
                feature=base_column,
                **(indicator_df.bfill() if backward else indicator_df).fillna(0),
            )
        )
    return pd.concat(tables)


def partial_autocorrelations(x: np.ndarray) -> list[float]:
    if len(x) < 12 or x.min() == x.max():
        return [math.nan] * 7
    centred = x - x.mean()
    autocov = np.array([centred[k:] @ centred[: len(x) - k] for k in range(7)])
    lags = np.abs(np.subtract.outer(range(6), range(6)))
    return [
        1.0,
        *[
            np.linalg.solve(autocov[lags[:k, :k]], autocov[1 : k + 1])[-1]
            for k in range(1, 7)
        ],
    ]


def lowess(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    if len(x) < 10:
        return np.full(len(x), math.nan)

    def fit_point(index: int, robustness_weights: np.ndarray) -> float:
        distances = np.abs(x - x[index])
        bandwidth = np.sort(distances)[2 * len(x) // 3 - 1]
        in_window = distances < bandwidth
        weights = (
            robustness_weights[in_window]
            * (1 - (distances[in_window] / bandwidth) ** 3) ** 3
        )
        if (weights > 1e-12).sum() < 2:
            return y[index]
        mean_x = np.average(x[in_window], weights=weights)
        mean_y = np.average(y[in_window], weights=weights)
        variance = np.average((x[in_window] - mean_x) ** 2, weights=weights)
        covariance = np.average(
            (x[in_window] - mean_x) * (y[in_window] - mean_y), weights=weights
        )
        return mean_y + (x[index] - mean_x) * covariance / max(variance, 1e-12)

    robustness_weights = np.ones(len(x))
    for _ in range(4):
        smoothed = np.array(
            [fit_point(index, robustness_weights) for index in range(len(x))]
        )
        residuals = np.abs(y - smoothed)
        if np.median(residuals) < 1e-12:
            break
        robustness_weights = (
            1 - np.minimum(1, residuals / (6 * np.median(residuals))) ** 2
        ) ** 2
    return smoothed


def predict_seasonal(
    train_df: pd.DataFrame, t: np.ndarray, dates: pd.Series
) -> np.ndarray:
    """Fit the seasonal model on the training data and predict for the given row numbers and dates."""

    def build_design_matrix(t: np.ndarray, dates: pd.Series) -> np.ndarray:
        days = pd.DatetimeIndex(dates)
        angle = 2 * np.pi * (days.dayofyear - 1) / (365 + days.is_leap_year)
        fourier_terms = [
            trig_fn(k * angle) for k in range(1, 7) for trig_fn in (np.sin, np.cos)
        ]
        return np.column_stack(
            [
                np.ones(len(t)),
                t,
                *[(t - 1) % 5 == j for j in range(1, 5)],
                *fourier_terms,
            ]
        )

    labelled_df = train_df.dropna(subset="to_predict")
    if labelled_df.dates.nunique() < 261:
        return np.full(len(t), math.nan)
    design_matrix = build_design_matrix(labelled_df.t, labelled_df.dates)
    independent_cols = []
    for col in range(design_matrix.shape[1]):
        if np.linalg.matrix_rank(design_matrix[:, [*independent_cols, col]]) > len(
            independent_cols
        ):
            independent_cols.append(col)
    return (
        build_design_matrix(t, dates)[:, independent_cols]
        @ np.linalg.lstsq(design_matrix[:, independent_cols], labelled_df.to_predict)[0]
    )


def fit_ridge(features: np.ndarray, target: np.ndarray) -> np.ndarray:
    return np.linalg.solve(
        features.T @ features + RIDGE_ALPHA * np.eye(features.shape[1]),
        features.T @ target,
    )


def read_input_files(data_dir: str) -> dict[tuple, list[list[str] | None]]:
    """Parse each file's non-blank lines into fields, header first. A line with an unclosed quote becomes None."""

    def parse_line(line: str) -> list[str] | None:
        try:
            return [
                field.strip()
                for field in next(
                    csv.reader([line.strip()], skipinitialspace=True, strict=True)
                )
            ]
        except csv.Error:
            return None

    lines = pd.read_parquet(f"{data_dir}/csv_lines.parquet")
    non_blank_lines = lines[lines.line_text.fillna("").str.strip() != ""].sort_values(
        "line_id"
    )
    return {
        file_key: list(map(parse_line, rows.line_text))
        for file_key, rows in non_blank_lines.groupby(["series_id", "file_name"])
    }


def as_date(cell: str) -> dt.date | None:
    try:
        return (
            dt.date.fromisoformat(cell)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", cell)
            else None
        )
    except ValueError:
        return None


def is_number(cell: str) -> bool:
    return bool(re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", cell))


def validate_line(file_name: str, header: list[str], fields: list[str] | None) -> tuple:
    """Validate a CSV line and return its status, date, features and label."""
    cells = dict(reversed(list(zip(header, fields or [], strict=False))))
    numeric_cells = [
        cells.get(name, "")
        for name in [*[f"Features_{i}" for i in range(133)], "ToPredict"]
    ]
    failures = {
        "no_time_column": "Dates" not in header,
        "no_target_column": file_name == "train.csv" and "ToPredict" not in header,
        "bad_width": fields is None or len(fields) != len(header),
        "bad_date": as_date(cells.get("Dates", "")) is None,
        "bad_number": not all(
            cell in ("", "NA", "NaN", "inf", "-inf") or is_number(cell)
            for cell in numeric_cells
        ),
    }
    for status, failed in failures.items():
        if failed:
            return status, None, None, None
    *features, label = [
        float(cell) if is_number(cell) else None for cell in numeric_cells
    ]
    return "ok", as_date(cells["Dates"]), features, label


def column_type(name: str, cells: list[str]) -> str:
    non_null_cells = [cell for cell in cells if cell not in ("", "NA", "NaN")]
    if not cells:
        return "string"
    if name == "Dates" and all(map(as_date, non_null_cells)):
        return "date"
    if all(re.fullmatch(r"[+-]?\d{1,18}", cell) for cell in cells):
        return "bigint"
    return (
        "double"
        if all(cell in ("inf", "-inf") or is_number(cell) for cell in non_null_cells)
        else "string"
    )


def parse_daily_rows(
    file_name: str, header: list[str], lines: list[list[str] | None]
) -> pd.DataFrame | None:
    """Return a file's dates and numeric columns, deduplicated and sorted by date, or None if the file is unusable."""
    well_formed_lines = [
        fields
        for fields in lines
        if fields and len(fields) == len(header) and "Dates" in header
    ]
    df = pd.DataFrame(
        [
            fields
            for fields in well_formed_lines
            if as_date(fields[header.index("Dates")])
        ]
    )
    numeric_indices = [
        idx
        for idx in df
        if column_type(header[idx], list(df[idx])) in ("bigint", "double")
    ]
    for idx in numeric_indices:
        df[idx] = [float(cell) if is_number(cell) else math.nan for cell in df[idx]]
    index_by_name = {header[idx]: idx for idx in reversed(numeric_indices)}
    if df.empty or (file_name == "train.csv" and "ToPredict" not in index_by_name):
        return None
    df = df.drop_duplicates().sort_values(header.index("Dates"), kind="stable")
    label = df.get(index_by_name.pop("ToPredict", None), math.nan)
    features = {name: df[idx] for name, idx in index_by_name.items()}
    return pd.DataFrame(
        {
            "dates": df[header.index("Dates")].map(as_date),
            "to_predict": label,
            **features,
        }
    )
