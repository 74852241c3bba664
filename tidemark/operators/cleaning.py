"""From raw rows to clean, ordered series.

Daily rows have ``row_id``, ``series_id``, ``dates``, numeric inputs and, for training, the label
``to_predict``. Quotes have ``quote_id``, ``series_id``, ``quoted_at``, ``received_at`` and ``price``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tidemark.functions.numeric import finite_or_null, finite_or_null_sql, quoted
from tidemark.operators.series import SeriesFrame, SeriesSpec, order_series

LABEL = "to_predict"
DAY_ID_COLUMNS = ("row_id", "series_id", "dates")
DAY_ID_SCHEMA = "row_id bigint, series_id bigint, dates date"
QUOTE_COLUMNS = ("quote_id", "series_id", "quoted_at", "x")
QUOTE_SCHEMA = "quote_id bigint, series_id bigint, quoted_at timestamp_ntz, x double"
DAY_SPEC = SeriesSpec(keys=("series_id",), order=("dates", "row_id"))
ARRIVAL_ORDER_SPEC = SeriesSpec(keys=("series_id",), order=("row_id",))
QUOTE_SPEC = SeriesSpec(keys=("series_id",), order=("quoted_at", "quote_id"))
FINGERPRINT_COLUMNS = ("_fingerprint_a", "_fingerprint_b")

# A wide row travels as this one array of doubles, in which NaN marks a missing cell.
VALUES_COL = "cells"


def get_input_columns(days: DataFrame) -> list[str]:
    """The numeric columns other than the ids and the label, in schema order."""
    numeric = [
        field.name for field in days.schema if isinstance(field.dataType, NumericType)
    ]
    return [name for name in numeric if name not in (*DAY_ID_COLUMNS, LABEL)]


def get_value_columns(days: DataFrame) -> list[str]:
    """The inputs, followed by the label if the table has one."""
    return get_input_columns(days) + ([LABEL] if LABEL in days.columns else [])


def require_label(days: DataFrame) -> DataFrame:
    """Fail before any job starts if training rows come without their label."""
    if LABEL not in days.columns:
        raise ValueError(f"The training data has no label column '{LABEL}'.")
    return days


def pack_finite_values(columns: Sequence[str], name: str = VALUES_COL) -> Column:
    """Numeric columns as one array with NaN for all that is not finite. Unlike null, NaN counts in a hash."""
    cells = ", ".join(
        finite_or_null_sql(column, otherwise="double('nan')") for column in columns
    )
    return F.expr(f"cast(array({cells}) AS array<double>)").alias(name)


def fingerprint_rows(
    days: DataFrame, columns: Sequence[str] = (), packed: Sequence[str] | None = None
) -> DataFrame:
    """The ids, the finite ``columns``, any ``packed`` ones as ``CELLS``, and a 128-bit fingerprint.

    The fingerprint stands for all values but ``columns``. A job can thus tell repeats from revisions
    without comparing wide rows, and without shuffling the columns that it does not need.
    """
    others = [
        name
        for name in get_value_columns(days)
        if name not in (*columns, *(packed or ()))
    ]
    kept = [F.expr(finite_or_null_sql(name)).alias(name) for name in columns]
    halves = {
        name: F.xxhash64(F.lit(seed), VALUES_COL, "_others")
        for seed, name in enumerate(FINGERPRINT_COLUMNS)
    }
    rows = days.select(
        *DAY_ID_COLUMNS,
        *kept,
        pack_finite_values(packed or ()),
        pack_finite_values(others, "_others"),
    ).withColumns(halves)
    return rows.drop("_others", VALUES_COL) if packed is None else rows.drop("_others")


def deduplicate_rows(rows: DataFrame, *aggregates: Column) -> DataFrame:
    """Of ``comparable_rows`` that differ only in ``row_id``, the one with the lowest."""
    content = [
        quoted(name) for name in rows.columns if name not in ("row_id", VALUES_COL)
    ]
    cells = (
        [F.first(VALUES_COL).alias(VALUES_COL)] if VALUES_COL in rows.columns else []
    )
    return rows.groupBy(*content).agg(
        F.min("row_id").alias("row_id"), *cells, *aggregates
    )


def build_day_series(
    days: DataFrame,
    columns: Sequence[str] = (),
    packed: Sequence[str] | None = None,
    width: int | None = None,
    few_tasks: bool = False,
) -> SeriesFrame:
    """The dated rows without repeats, in order, with some value ``columns`` and any ``packed`` ones as ``CELLS``.

    Rows repeat each other only if they agree in every value column, kept or not. Different rows of
    one date all stay, ordered by ``row_id``.
    """
    rows = fingerprint_rows(days.where("dates IS NOT NULL"), columns, packed)
    width = width or len(columns) + len(packed or ())
    return order_series(
        rows,
        DAY_SPEC,
        width,
        lambda repeated: deduplicate_rows(repeated).drop(*FINGERPRINT_COLUMNS),
        few_tasks=few_tasks,
    )


def build_raw_series(days: DataFrame) -> SeriesFrame:
    """Every row, repeated and undated ones included, in delivery order and with its values as ``CELLS``."""
    columns = get_value_columns(days)
    return order_series(
        days.select(*DAY_ID_COLUMNS, pack_finite_values(columns)),
        ARRIVAL_ORDER_SPEC,
        len(columns),
    )


def index_days(days: DataFrame) -> DataFrame:
    """The ids of the rows without repeats, their ``copies`` and their ``row_index``; undated rows come last."""
    rows = fingerprint_rows(days).withColumn(
        "_day", F.coalesce(F.unix_date("dates").cast("bigint"), F.lit(2**31))
    )
    series = order_series(
        rows,
        SeriesSpec(DAY_SPEC.keys, ("_day", "row_id")),
        deduplicate=lambda repeated: deduplicate_rows(
            repeated, F.count("*").alias("copies")
        ),
    )
    return series.numbered("row_index").rows.select(
        *DAY_ID_COLUMNS, "row_index", "copies"
    )


def clean_quotes(quotes: DataFrame) -> DataFrame:
    """The quotes that have a time, with their finite price as ``x``. Repeats are still there."""
    return (
        quotes.where("quoted_at IS NOT NULL")
        .withColumn("x", finite_or_null("price"))
        .select(*QUOTE_COLUMNS)
    )


def build_quote_series(quotes: DataFrame) -> SeriesFrame:
    """The timed quotes without repeats, in order of time and then of ``quote_id``."""
    return order_series(
        clean_quotes(quotes),
        QUOTE_SPEC,
        deduplicate=lambda repeated: repeated.distinct(),
    )
