"""Small test tables. All values, including the malformed lines, are synthetic."""

import datetime as dt
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")
INPUT_COLUMNS = [f"features_{number}" for number in range(8)]
TEST_SERIES = {1: ("2021-03-01", 150), 3: ("2021-06-01", 9), 9: ("2021-06-01", 25)}
TEST_SEED = 2
_ARROW_TYPES = {
    "long": pa.int64(),
    "double": pa.float64(),
    "text": pa.string(),
    "date": pa.date32(),
    "time": pa.timestamp("us"),
}


def table(schema_str: str, rows: list[tuple]) -> pa.Table:
    """A table from rows and column declarations such as ``"line_no long, line_text text"``."""
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[type_name])
            for name, type_name in map(str.split, schema_str.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(output_dir: Path, tables: dict[str, pa.Table]) -> str:
    output_dir.mkdir(exist_ok=True)
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def build_all_tables() -> dict[str, pa.Table]:
    train = days(
        {
            1: ("2018-11-05", 620),
            2: ("2019-12-16", 300),
            3: ("2020-06-01", 30),
            4: ("2020-02-28", 1),
        },
        1,
    )
    test = days(TEST_SERIES, TEST_SEED).drop_columns("to_predict")
    return {
        "train_days": train,
        "test_days": test,
        "quotes": quotes(),
        "submissions": submissions(train, test),
        "run_log": run_log(),
        "csv_lines": csv_lines(),
        "lineitem": lineitem(),
        "column_notes": table(
            "line_no long, line_text text", list(enumerate(_FEATURE_NOTES, 1))
        ),
        "wanted_features": table(
            "line_no long, feature_name text", list(enumerate(_REQUESTED_FEATURES, 1))
        ),
    }


def days(series: dict[int, tuple[str, int]], seed: int) -> pa.Table:
    """Generate daily rows from each series' start date and length.

    The label depends on features 0 and 1 and a seasonal term. Feature 2 is a noisy copy of feature 0,
    3 is the negation of 1, 4 is constant, 5 is mostly null, 6 is a step function that can be zero
    and 7 has large values.
    """
    rng, rows = np.random.default_rng(seed), []
    for series_id, (start, length) in series.items():
        dates = list(pd.bdate_range(start, periods=length).date)
        x0, x1 = rng.normal(size=(2, length)).round(2)
        seasonality = np.sin([date.timetuple().tm_yday / 58 for date in dates])
        label = (
            0.2
            + 0.1 * x0
            - 0.05 * x1
            + 0.03 * seasonality
            + rng.normal(0, 0.02, length)
        ).round(4)
        sparse = np.where(rng.random(length) < 0.02, x1, None)
        steps = np.repeat(rng.integers(-1, 3, length) * 0.1, 70)[:length]
        large = rng.integers(1, 900, length) * 1000.0
        columns = [
            x0,
            x1,
            x0 + rng.normal(0, 0.1, length),
            -x1,
            np.full(length, 0.3),
            sparse,
            steps,
            large,
            label,
        ]
        cells = np.array(columns, dtype=object).T
        for invalid_value in (None, NAN, INF, -INF):
            cells[rng.random(cells.shape) < 0.003] = invalid_value
        cells[:3, 7] = cells[200:350, 2] = None
        rows += [
            [series_id, date, *values]
            for date, values in zip(dates, cells.tolist(), strict=True)
        ]
    del rows[40:47]
    saturday = next(row[1] for row in rows if row[1].weekday() == 4) + dt.timedelta(1)
    null_padding = [None] * (len(INPUT_COLUMNS) - 1)
    rows += [
        *[rows[10]] * 20,
        [*rows[11][:-1], 0.5],
        [*rows[12][:2], 9.0, *rows[12][3:]],
        [1, saturday, *rows[13][2:]],
        *[[1, None, *rows[14][2:]]] * 2,
        [5, None, *rows[15][2:]],
        *[
            [6, saturday, *pair, *null_padding]
            for pair in ((0.0, NAN), (-0.0, None), (0.0, INF), (None, 0.0))
        ],
        *[[7, row[1], *[1.1] * (len(INPUT_COLUMNS) + 1)] for row in rows[:15]],
    ]
    rows_with_ids = [
        (row_id, *rows[index])
        for row_id, index in enumerate(rng.permutation(len(rows)).tolist())
    ]
    value_schema = ", ".join(
        f"{name} double" for name in (*INPUT_COLUMNS, "to_predict")
    )
    return table(
        f"row_id long, series_id long, dates date, {value_schema}", rows_with_ids
    )


def quotes() -> pa.Table:
    """Generate price quotes for several series.

    One long series has long null gaps and many quotes with the same timestamp. The others include
    constant, all-null, very short and mixed-sign series.
    """
    rng = np.random.default_rng(3)
    random_walk = (5000 + rng.normal(0, 9, 1100).cumsum()).round(2).astype(object)
    random_walk[:70] = random_walk[400:610] = random_walk[-3:] = None
    random_walk[[90, 95, 100, 101, 700, 720]] = [NAN, INF, 0.0, 0.0, 50_000.0, -INF]
    prices_by_series = {
        1: random_walk,
        2: rng.normal(0, 0.03, 320).round(2),
        3: [1999.99] * 200,
        4: [None] * 140,
        5: [7.0],
        6: [None, 2.0, None, None, 3.5],
        7: np.arange(30) * 0.5,
    }
    start, rows = dt.datetime(2023, 10, 30, 9), []
    for series_id, prices in prices_by_series.items():
        hours = rng.integers(0, 12, len(prices)).cumsum()
        hours[800:950] = hours[800:950].max(initial=0)
        for hour, price in zip(hours.tolist(), prices, strict=True):
            quoted_at = start + dt.timedelta(hours=hour)
            delay = (
                dt.timedelta(days=int(rng.integers(1, 120)))
                if rng.random() < 0.05
                else dt.timedelta(0, 2)
            )
            rows.append((len(rows), series_id, quoted_at, quoted_at + delay, price))
    rows += [
        (len(rows), 1, None, start, 5.0),
        (len(rows) + 1, 8, None, start, -0.0),
        *rows[::40],
        *[rows[150]] * 300,
    ]
    shuffled = [rows[index] for index in rng.permutation(len(rows))]
    return table(
        "quote_id long, series_id long, quoted_at time, received_at time, price double",
        shuffled,
    )


def submissions(train: pa.Table, test: pa.Table) -> pa.Table:
    rng, rows = np.random.default_rng(4), []
    for day in train.to_pylist() + test.to_pylist():
        for model_tag in ("3.1", "3.10", "4.0", "0.9"):
            for _ in range(rng.choice([0, 1, 2], p=[0.05, 0.85, 0.1])):
                prediction = (day.get("to_predict") or 0.2) + rng.normal(0, 0.05)
                value = rng.choice(
                    [prediction, None, NAN, INF], p=[0.97, 0.01, 0.01, 0.01]
                )
                rows.append(
                    (len(rows), model_tag, day["series_id"], day["dates"], value)
                )
    return table(
        "entry_id long, model_tag text, series_id long, dates date, predicted double",
        rows,
    )


def lineitem() -> pa.Table:
    rng = np.random.default_rng(5)
    start = dt.datetime(1999, 12, 1)
    rows = [
        (
            rng.choice(["A", "a", "R", None]),
            start + dt.timedelta(int(rng.integers(60))),
            price,
        )
        for price in [
            *rng.uniform(1, 900, 600).round(3),
            0.125,
            -0.125,
            1.005,
            None,
            NAN,
            INF,
        ]
    ]
    return table(
        "l_returnflag text, l_shipdate time, l_extendedprice double",
        [*rows, *rows[:9], ("A", None, 5.0)],
    )


def run_log() -> pa.Table:
    prefix = "2025-01-31 23:59:59,001 - INFO - "
    first_run = [
        prefix
        + "Trial 0 - Params: {'max_depth': 9, 'gamma': 1.5e-1, 'tree_method': 'hist'} - MSE: 0.0072",
        prefix
        + "Trial 0 - Params: {'max_depth': 9, 'gamma': 1.5e-1, 'tree_method': 'hist'} - MSE: 0.0072",
        prefix
        + "Trial 1 - Params: {'max_depth': 3, 'max_depth': -4, 'gamma': 2, 'gamma': None} - MSE: 0.0072",
        prefix
        + "Trial 2 - Params: {'min_samples_leaf': 3, 'iterations': 'many'} - MSE: 0.5",
        prefix + "Trial 3 - Params: {'min_samples_leaf': 3} - MSE: nan",
        prefix + "Trial 0 - Params: {} - MSE: 0.9",
        prefix + "Trial 1234567890 - Params: {'max_depth': 1} - MSE: 0.0001",
        prefix + "Trial 5 - Params: {'max_depth': 1} - MSE: 0.0001 ",
        prefix + "trial 6 - Params: {'max_depth': 1} - MSE: 0.0001",
        prefix + "Trial 7 - Params: {'max_depth': 1, 'gam",
        "2025-02-30 10:00:00,000 - INFO - Trial 8 - Params: {'max_depth': 1} - MSE: 0.0001",
        "2025-02-03 10:00:61,000 - INFO - Fold 4 MSE: 0.1",
        prefix + "Fold 0 MSE: nan",
        prefix + "Fold 1 MSE: 0.25",
        prefix + "Fold 00 MSE: 0.75",
        "",
        None,
    ]
    other_runs = [
        (2, prefix + "Fold 0 MSE: 0.1"),
        (3, prefix + "Fold 0 MSE: 0.1"),
        (3, prefix + "Fold 1 MSE: nan"),
        (4, first_run[0]),
    ]
    lines = [*[(1, line) for line in first_run], *other_runs]
    return table(
        "line_id long, run_id long, line_text text",
        [(index, *line) for index, line in enumerate(lines)],
    )


def csv_lines() -> pa.Table:
    long_file = [
        f"{date},{index % 7}.5,{index % 3}"
        for index, date in enumerate(pd.bdate_range("2021", "2022").date)
    ]
    files = {
        (1, "train.csv"): [
            None,
            "  \r",
            'Remark, Features_5 ,"Dates",ToPredict,Features_0,Features_5\r',
            '"a, ""b""", 1e-3 ,2021-03-01,+2,"  -.5 ",junk\r',
            '"' + 'very long, ""quoted"" ' * 2000 + '",NA,2021-03-02,inf,,1',
            "größer,NaN,2021-03-02,-inf,7.,1",
            "größer,NaN,2021-03-02,-inf,7.,1",
            '5" pipe,1,2021-03-03,1,1,1',
            '"left open,1,2021-03-03,1,1,1',
            "x,1,2021-03-04,1,1",
            "x,1,2021-03-04,1,1,1,",
            "x,#ERR,2021-02-30,1,1,1",
            "x,1,2021-3-4,1,1,1",
            "x,1,,1,1,1",
            'x,"1,5",2021-03-05,1,1,1',
            "x,1,2021-03-05,1d,1,1",
            "x,Infinity,2021-03-05,1,1,1",
            'Remark, Features_5 ,"Dates",ToPredict,Features_0,Features_5\r',
        ],
        (1, "test.csv"): [
            "Dates,Features_0,Features_1",
            *long_file,
            long_file[3],
            "2021-01-05,9,9",
            "soon,1,1",
        ],
        (2, "train.csv"): ["Dates,Features_0", "2021-03-01,1"],
        (2, "test.csv"): [
            "ID,Features_1,Features_132,Dates",
            "0,2,,2021-03-02",
            "-1,3,,2021-03-01",
        ],
        (3, "test.csv"): ["dates,Features_0", "2021-03-01,1234567890123456789"],
        (4, "train.csv"): ["Dates,ToPredict"],
        (5, "test.csv"): [None, ""],
    }
    lines = [
        (*file_key, line)
        for file_key, file_lines in files.items()
        for line in file_lines
    ]
    rows = [(1000 * index, *line) for index, line in enumerate(lines)]
    return table(
        "line_id long, series_id long, file_name text, line_text text", rows[::-1]
    )


_FEATURE_NOTES = [
    "wool, price of wool",
    ' "tin" , price of tin ,stray',
    "zinc",
    ", größer",
    None,
    "lead,  ",
]
_REQUESTED_FEATURES = [
    " Features_0_RSI_14 ",
    "features_0_rsi_14",
    "features_6_streak",
    "features_7",
    "week_sin_roll_mean_5",
    "year",
    "features_0_lag_9",
    "to_predict",
    "",
    None,
]
