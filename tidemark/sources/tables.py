"""Readers for the input tables in a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.files import path_exists
from tidemark.functions.numeric import quoted
from tidemark.operators.cleaning import LABEL
from tidemark.operators.reshaping import POSITION_COL
from tidemark.session import materialize

# CSV headers of the date and label columns.
TIME_HEADER = "Dates"
LABEL_HEADER = "ToPredict"

# Lowercase null representations used by spreadsheets and DataFrame libraries.
_NULL_TOKENS = ("", "na", "n/a", "#n/a", "<na>", "nan", "-nan", "none", "null")

logger = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_days(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """The daily rows of a split: ``<split>_days.parquet``, or else the one series in ``<split>.csv``."""
    csv_path = f"{data_dir}/{split}.csv"
    if not path_exists(spark, f"{data_dir}/{split}_days.parquet") and path_exists(
        spark, csv_path
    ):
        return read_series_csv(spark, csv_path)
    return read_table(spark, data_dir, f"{split}_days")


def read_splits(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {split: read_days(spark, data_dir, split) for split in ("train", "test")}


def read_series_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a trusted CSV file with a header as the daily rows of series 0. Unparseable dates raise an error.

    Without a schema, a column is inferred as numeric if every value is a number, an infinity or a null
    token. Columns that remain strings are logged. For files that may be malformed, see ``csv_files``.
    """
    raw_df = spark.read.csv(
        path, schema=schema, header=True, escape='"', mode="FAILFAST"
    )
    column_names = [
        {TIME_HEADER: "dates", LABEL_HEADER: LABEL}.get(name, name.lower())
        for name in raw_df.columns
    ]
    daily_df = raw_df.toDF(*column_names).withColumn("dates", F.to_date("dates"))
    if schema is None:
        daily_df = _cast_numeric_columns(daily_df, path)
    id_columns = [
        F.monotonically_increasing_id().alias("row_id"),
        F.lit(0).cast("bigint").alias("series_id"),
    ]
    return materialize(daily_df.select(*id_columns, "*"))


def column_notes(lines_df: DataFrame) -> DataFrame:
    """Parse the data dictionary into each input's zero-based ``position``, ``label`` and ``description``."""
    return lines_df.selectExpr(
        f"line_no - 1 AS {POSITION_COL}",
        "nullif(trim(split_part(line_text, ',', 1)), '') AS label",
        "nullif(trim(split_part(line_text, ',', 2)), '') AS description",
    )


def parse_feature_list(lines_df: DataFrame) -> DataFrame:
    """Trim and lowercase a manually maintained feature list, returning each ``feature`` with its first ``line_no``."""
    features_df = lines_df.select(
        "line_no", F.lower(F.trim("feature_name")).alias("feature")
    ).where("feature != ''")
    return features_df.groupBy("feature").agg(F.min("line_no").alias("line_no"))


def _cast_numeric_columns(daily_df: DataFrame, path: str) -> DataFrame:
    trimmed_columns = {
        name: F.trim(F.col(quoted(name)))
        for name in daily_df.columns
        if name != "dates"
    }
    is_text = [
        ~F.lower(col).isin(*_NULL_TOKENS) & col.try_cast("double").isNull()
        for col in trimmed_columns.values()
    ]
    _, *text_flags = daily_df.agg(F.count("*"), *map(F.bool_or, is_text)).first()
    text_columns = [
        name
        for name, has_text in zip(trimmed_columns, text_flags, strict=True)
        if has_text
    ]
    if LABEL in text_columns:
        raise ValueError(f"The label {LABEL_HEADER} in {path} is not numeric.")
    if text_columns:
        logger.warning(
            "These columns of %s hold text and give no features: %s",
            path,
            ", ".join(text_columns),
        )
    return daily_df.withColumns(
        {
            name: col.try_cast("double")
            for name, col in trimmed_columns.items()
            if name not in text_columns
        }
    )
