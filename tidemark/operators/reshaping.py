"""Reshape between wide format (one column per feature) and long format (one row per value)."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.numeric import quoted

POSITION_COL = "position"


def pack_columns(columns: Sequence[str]) -> Column:
    """Pack numeric columns into one array of doubles."""
    return F.expr(
        f"cast(array({', '.join(f'double({quoted(name)})' for name in columns)}) AS array<double>)"
    )


def unpack_array_sql(array_col: str, names: Sequence[str]) -> list[str]:
    """Return SQL expressions that unpack an array into named columns."""
    return [
        f"{quoted(array_col)}[{position}] AS {quoted(name)}"
        for position, name in enumerate(names)
    ]


def double_columns_ddl(names: Sequence[str]) -> str:
    """Return a DDL schema string that declares each named column as a double."""
    return ", ".join(f"{quoted(name)} double" for name in names)


def names_to_array(names: Sequence[str]) -> Column:
    """Build a constant array of the names, sent to the JVM as a single literal regardless of their number."""
    return F.slice(F.split(F.lit("\n".join(names)), "\n"), 1, len(names))


def name_at(names: Sequence[str], position: Column | str = POSITION_COL) -> Column:
    """Look up the name at a zero-based position."""
    return F.get(names_to_array(names), position)


def build_name_table(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Build a lookup table with one row per name: its ``position`` and the name as ``feature``."""
    return spark.range(1, numPartitions=1).select(
        F.posexplode(names_to_array(names)).alias(POSITION_COL, "feature")
    )


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    names: Sequence[str],
    values_col: str | None = None,
) -> DataFrame:
    """Unpivot to one row per input row and name, with the ID columns, ``position``, ``x`` and the name as ``feature``.

    ``values_col`` is an array column with one element per name. If omitted, the named columns are packed into
    an array. Exploding it takes one small loop, whereas ``unpivot`` would plan a projection for every column.
    """
    packed_df = df.withColumn(
        "_values", pack_columns(names) if values_col is None else F.col(values_col)
    )
    melted_df = packed_df.select(
        *id_cols, F.posexplode("_values").alias(POSITION_COL, "x")
    )
    return melted_df.withColumn("feature", name_at(names))


def collect_by_position(column: str) -> Column:
    """Collect a group's values into an array ordered by position, reversing ``melt``.

    The array size is bounded by the number of columns.
    """
    return F.sort_array(F.collect_list(F.struct(POSITION_COL, column)))[column]


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_splits(splits: dict[str, DataFrame]) -> DataFrame:
    """Union the splits, adding each split's name as a leading ``split`` column."""
    return union(
        df.select(F.lit(name).alias("split"), "*") for name, df in splits.items()
    )
