"""Tests for feature tables and forecasts built from synthetic CSV files with no predefined schema."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from tidemark.cli import main
from tidemark.operators.features import CALENDAR_BASE_COLUMNS, feature_table

pytestmark = pytest.mark.side_by_side


def create_inbox(base_dir: Path, files: dict[tuple[int, str], str]) -> str:
    inbox = base_dir / "inbox"
    for (series_id, file_name), text in files.items():
        (partition_dir := inbox / f"series_id={series_id}/file_name={file_name}").mkdir(
            parents=True
        )
        (partition_dir / "delivery.csv").write_text(text)
    return str(inbox)


def make_weather_data(seed: int, num_days: int) -> pd.DataFrame:
    """Generate business-day weather data whose label is the rainfall lagged by three rows."""
    values = np.random.default_rng(seed).normal(size=(num_days, 3)).round(3)
    pdf = pd.DataFrame(values, columns=["Rain (mm.)", "id", "ID"]).assign(
        Dates=pd.bdate_range("2020", periods=num_days)
    )
    return pdf.assign(ToPredict=pdf["Rain (mm.)"].shift(3))


def test_expand_deduplicates_by_parsed_value_and_reports_skipped_files_and_columns(
    spark, tmp_path, store
):
    lines = [
        "2020-01-02,1.50,9,a,NA,7,1",
        "2020-01-02,1.5,9,a,inf,7,1",
        "2020-01-02,1.5,9,b,,7,1",
    ]
    lines += ["2020-01-01,-0.0,9,,4,7,2", "2020-01-01,0,9,NA,4,7,+2", "x,x,x,x,x,x,x"]
    files = {
        (1, "train.csv"): "\n".join(["Dates,a.b,year,note,ToPredict,a.b,ID", *lines]),
        (2, "train.csv"): "Dates,ToPredict\n2020-01-01,high",
        (3, "test.csv"): "Day,a\n2020-01-01,1",
        (4, "test.csv"): "Dates,a",
    }
    main(["expand", create_inbox(tmp_path, files), store.root, "--lags", "2"])
    features_df = store.read("file_features")
    assert features_df.count() == 3 * (len(CALENDAR_BASE_COLUMNS) + 2)
    actual = (
        features_df.where("feature = 'a.b'")
        .orderBy("row_index")
        .select("row_index", "x", "to_predict", "lag_2")
    )
    assert actual.collect() == [(0, 0, 4, 0), (1, 1.5, 4, 0), (2, 1.5, 4, 0)]
    assert sorted(store.read("left_out").drop("file_name").collect()) == [
        (1, "note", "text_column"),
        (2, None, "no_numeric_target"),
        (3, None, "no_time_column"),
        (4, None, "no_dated_lines"),
    ]
