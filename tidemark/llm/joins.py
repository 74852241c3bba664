"""Lookup joins that handle skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize, get_parallelism

BROADCAST_BYTES_SETTING = "spark.tidemark.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 16 << 20


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a DataFrame of numeric, string and binary columns is smaller than the broadcast threshold."""
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )
    variable_sizes = [
        F.zeroifnull(F.octet_length(name))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    row_bytes: Column = sum(variable_sizes, F.lit(8 * (len(df.columns) + 1)))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) < threshold


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a materialized ``lookup_df`` that has few rows per ``join_key``.

    A small lookup table is broadcast. Otherwise, hot keys (those with more than one task's share of the rows) are
    salted across all tasks. There cannot be more hot keys than tasks.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), join_key, how)
    num_tasks = get_parallelism(df.sparkSession)
    salt_col = unique_column_name("salt", df, lookup_df)
    key_counts_df = materialize(df.groupBy(join_key).agg(F.count("*").alias(salt_col)))
    total_rows = key_counts_df.agg(F.sum(salt_col)).first()[0] or 0
    hot_keys_df = F.broadcast(
        key_counts_df.where(F.col(salt_col) > total_rows / num_tasks).withColumn(
            salt_col, F.lit(num_tasks)
        )
    )
    num_salts = F.coalesce(salt_col, F.lit(1))
    salted_df = df.join(hot_keys_df, join_key, "left").withColumn(
        salt_col, F.pmod(F.spark_partition_id(), num_salts)
    )
    replicated_df = lookup_df.join(hot_keys_df, join_key, "left").withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [join_key, salt_col], how).drop(salt_col)


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to ``name`` until it does not collide with any column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
