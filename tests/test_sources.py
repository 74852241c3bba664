"""Tests for input file readers, run log loading and the result store."""

import datetime as dt
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import DateTimeException
from tests.helpers import assert_tables_equal
from tidemark.sources import run_logs
from tidemark.sources.store import MissingResultError, Store, UpsertTable
from tidemark.sources.tables import read_days, read_table

pytestmark = pytest.mark.side_by_side


def test_plain_csv_is_read_as_single_series(spark, tmp_path):
    (tmp_path / "train.csv").write_text(
        "Dates,Features_0,ToPredict\n2020-01-03,1.5,0.1\n2020-01-02,,0.2\n"
    )
    days = read_days(spark, str(tmp_path)).orderBy("row_id").drop("row_id")
    assert days.columns == ["series_id", "dates", "features_0", "to_predict"]
    assert days.collect() == [
        (0, dt.date(2020, 1, 3), 1.5, 0.1),
        (0, dt.date(2020, 1, 2), None, 0.2),
    ]


def test_csv_columns_with_missing_or_non_finite_values_stay_numeric(
    spark, tmp_path, caplog
):
    cells = ["inf", "-inf", "NA", "nan", " 1e3 ", "N/A"]
    lines = [
        f"2020-01-0{day},{cell},{cell},remark {day}"
        for day, cell in enumerate(cells, start=1)
    ]
    (tmp_path / "train.csv").write_text(
        "\n".join(["Dates,Tin.Price,ToPredict,Remark", *lines])
    )
    days = read_days(spark, str(tmp_path)).orderBy("dates")
    assert days.dtypes[3:] == [
        ("tin.price", "double"),
        ("to_predict", "double"),
        ("remark", "string"),
    ]
    assert [str(row.to_predict) for row in days.collect()] == [
        "inf",
        "-inf",
        "None",
        "nan",
        "1000.0",
        "None",
    ]
    assert "give no features: remark" in caplog.text


def test_unparseable_csv_date_raises(spark, tmp_path):
    (tmp_path / "test.csv").write_text("Dates,Features_0\nsoon,1.5\n")
    with pytest.raises(DateTimeException):
        read_days(spark, str(tmp_path), "test")


def test_load_trials_is_idempotent(spark, odd_tables, store):
    log_df = read_table(spark, odd_tables, "run_log")
    run_logs.load_trials(log_df.where("run_id = 1"), store)
    trials_df = run_logs.load_trials(log_df, store)
    assert_tables_equal(
        trials_df, run_logs.parse_trial_params(log_df).drop("line_digest")
    )
    assert_tables_equal(
        run_logs.load_trials(log_df.withColumn("line_id", log_df.line_id + 100), store),
        trials_df,
    )


def test_rerun_replaces_result_only_on_success(spark, store):
    with pytest.raises(MissingResultError, match="numbers"):
        store.read("numbers")
    store.write("numbers", spark.range(3))
    store.write("numbers", spark.range(5))
    with pytest.raises(RuntimeError), store.new_version("numbers") as folder:
        spark.range(9).write.parquet(folder)
        raise RuntimeError
    assert store.read("numbers").count() == 5


def test_upsert_writes_only_affected_partitions(spark, store):
    table = UpsertTable(store, "days", "id int, day date, x int", ("id",), "day")
    table.upsert(
        spark.sql(
            "VALUES (1, date'2020-01-05', 1), (2, date'2020-02-05', 1) AS t(id, day, x)"
        )
    )
    table.upsert(spark.sql("VALUES (3, date'2020-02-06', 1) AS t(id, day, x)"))
    table.upsert(spark.sql("VALUES (2, date'2020-02-05', 9) AS t(id, day, x)"))
    assert sorted(table.read().select("id", "x").collect()) == [(1, 1), (2, 9), (3, 1)]
    assert [
        path.name for path in local_path(store.latest("days")).glob("*/period=*")
    ] == ["period=2020-02-01"]


def test_compaction_deletes_only_files_written_by_current_run(spark, store):
    def open_table(store: Store) -> UpsertTable:
        return UpsertTable(store, "days", "id int, day date, x int", ("id",), "day")

    for step in range(10):
        updates_df = spark.sql(
            f"VALUES ({step % 3}, date'2020-01-05', {step}) AS t(id, day, x)"
        )
        open_table(store if step else Store(spark, store.root)).upsert(
            updates_df, notes=updates_df
        )
    assert sorted(open_table(store).read().select("id", "x").collect()) == [
        (0, 9),
        (1, 7),
        (2, 8),
    ]
    folders = {
        version: local_path(folder)
        for version, folder in store.versions("days").items()
    }
    remaining = {
        pattern: [version for version in folders if any(folders[version].glob(pattern))]
        for pattern in ("*/period=*", "notes")
    }
    assert remaining == {"*/period=*": [0, 7, 8, 9], "notes": [0, 8, 9]}
    assert open_table(store).superseded() == [
        f"{store.versions('days')[0]}/rows/period=2020-01-01"
    ]


def local_path(folder: str) -> Path:
    return Path(folder.removeprefix("file:"))
