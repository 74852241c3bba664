"""Detect series that are too long for one task and split them into consecutive blocks."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import quoted
from tidemark.session import materialize, get_parallelism

BLOCK_COL = "_block"

# Overrides the maximum number of rows a series can have before it is split across tasks.
TASK_ROWS_CONF_KEY = "spark.tidemark.taskRows"

# Workload is measured in values: rows * (values per row + a fixed per-row overhead).
ROW_OVERHEAD = 7
SMALLEST_TASK_VALUES = 50_000
LARGEST_TASK_VALUES = 8_000_000

# Large workloads get up to BALANCING_WAVES times the usual partition count to reduce skew between series,
# and more if needed to keep each partition below LARGEST_PARTITION_VALUES.
BALANCING_WAVES = 4
LARGEST_PARTITION_VALUES = 128_000_000

# Below either size, splitting a series costs more than it saves.
MIN_SPLIT_VALUES = 600_000
MIN_SPLIT_ROWS = 8_192

# Up to this many long series are selected with an IN filter, which is pushed down to the scan and avoids a join.
MOST_LISTED_SERIES = 500

# Size limits for the two broadcast tables. Anything beyond them uses a shuffle join.
MOST_SPLIT_SERIES = 250_000
MOST_CUTS = 250_000

# Blocks are hash-partitioned across tasks, so keep them small enough that uneven assignment causes little skew.
BLOCKS_PER_TASK = 8

# Sampled rows in every block except the last of a series, and therefore also the minimum size of those blocks.
SAMPLES_PER_BLOCK = 64


@dataclass(frozen=True)
class LongSeries:
    """The series to split, with their total row count in ``rows``.

    ``members`` is a key predicate if there are few series, otherwise a DataFrame of the longest series' keys. ``others``
    holds any keys beyond the broadcast limit, each of which has too small a share of the rows to skew a shuffle.
    """

    members: Column | DataFrame
    others: DataFrame | None
    rows: int
    most_rows: int
    block_rows: int

    @property
    def are_few(self) -> bool:
        """Whether there are at most ``MOST_LISTED_SERIES`` series, so a few rows per series can be broadcast."""
        return isinstance(self.members, Column)

    @property
    def have_few_blocks(self) -> bool:
        """Whether a table with one narrow row per block is small enough to broadcast."""
        return self.rows <= MOST_CUTS * self.block_rows

    def only(self, df: DataFrame) -> DataFrame:
        longest_df = (
            df.where(self.members)
            if self.are_few
            else _join_on_keys(df, F.broadcast(self.members), "left_semi")
        )
        if self.others is None:
            return longest_df
        return longest_df.union(
            _join_on_keys(
                replace(self, others=None).without(df), self.others, "left_semi"
            )
        )

    def without(self, df: DataFrame) -> DataFrame:
        remaining_df = (
            df.where(~self.members)
            if self.are_few
            else _join_on_keys(df, F.broadcast(self.members), "left_anti")
        )
        return (
            remaining_df
            if self.others is None
            else _join_on_keys(remaining_df, self.others, "left_anti")
        )


@dataclass(frozen=True)
class PartitionLayout:
    """Describes how a table's series are partitioned across tasks."""

    partitions: int
    long: LongSeries | None = None


def plan_partition_layout(
    df: DataFrame,
    keys: Sequence[str],
    values_per_row: int = 1,
    balance: bool = True,
    few_tasks: bool = False,
) -> PartitionLayout:
    """Count the rows per series, reading only the keys, and decide which series to split.

    A series is long if it does not fit comfortably in a task's memory or, with ``balance``, if it alone
    exceeds an evenly sized shuffle partition. With ``few_tasks``, large workloads get extra partitions
    only to bound partition size, not to reduce skew.
    """
    spark = df.sparkSession
    counts_df = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    has_null_key = F.array_contains(F.array(*[F.isnull(key) for key in keys]), True)
    total_rows, max_series_rows, any_null_keys = counts_df.agg(
        F.sum("_rows"), F.max("_rows"), F.bool_or(has_null_key)
    ).first()
    if any_null_keys:
        raise ValueError(f"The series keys {list(keys)} must not be null.")
    if not total_rows:
        return PartitionLayout(partitions=1)

    row_cost = values_per_row + ROW_OVERHEAD
    total_cost = total_rows * row_cost
    parallelism = get_parallelism(spark)
    target_task_cost = (
        max(total_cost // parallelism, MIN_SPLIT_VALUES)
        if balance
        else LARGEST_TASK_VALUES
    )
    max_task_rows = max(
        min(target_task_cost, LARGEST_TASK_VALUES) // row_cost, MIN_SPLIT_ROWS
    )
    max_task_rows = int(spark.conf.get(TASK_ROWS_CONF_KEY, None) or max_task_rows)
    balancing_waves = min(
        total_cost / parallelism / LARGEST_TASK_VALUES,
        1 if few_tasks else BALANCING_WAVES,
    )
    num_waves = math.ceil(
        max(balancing_waves, total_cost / parallelism / LARGEST_PARTITION_VALUES)
    )
    num_partitions = min(
        parallelism * num_waves, math.ceil(total_cost / SMALLEST_TASK_VALUES)
    )
    if max_series_rows <= max_task_rows:
        return PartitionLayout(num_partitions)
    sorted_counts_df = counts_df.where(F.col("_rows") > max_task_rows).orderBy(
        F.desc("_rows")
    )
    block_rows = math.ceil(max_task_rows / BLOCKS_PER_TASK)
    return PartitionLayout(
        num_partitions,
        LongSeries(
            *_identify_long_series(sorted_counts_df, keys), max_series_rows, block_rows
        ),
    )


def split_into_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    long_series: LongSeries,
) -> DataFrame:
    """Assign 0-based block IDs to ranges of about ``long_series.block_rows`` consecutive rows within each series.

    Boundaries come from a hash sample of the order columns, including tie-breakers, so even rows that share a
    timestamp are spread out. Rows are assigned by binary search over the boundaries, without being shuffled. If there are
    too many boundaries to broadcast, coarser ones divide each series into sections, which are split with a shuffle join.
    """
    section_rows = max(long_series.block_rows, math.ceil(long_series.rows / MOST_CUTS))
    boundaries_df = materialize(
        _cuts(df, keys, order_cols, section_rows).select(
            *keys, *_boundary_columns(order_cols)
        )
    )
    # Size the binary search for twice the expected number of boundaries in the longest series.
    max_boundaries = math.ceil(
        2 * long_series.most_rows / max(section_rows, SAMPLES_PER_BLOCK)
    )
    assigned_df = _assign_blocks_by_binary_search(
        df.join(F.broadcast(boundaries_df), list(keys), "left"),
        order_cols,
        max_boundaries,
    )
    if not long_series.have_few_blocks:
        sections_df = assigned_df.selectExpr(
            *map(quoted, df.columns), f"{BLOCK_COL} AS _section"
        )
        return materialize(
            _split_sections(sections_df, keys, order_cols, long_series.block_rows)
        )
    return assigned_df.selectExpr(*map(quoted, df.columns), BLOCK_COL)


def join_with_hot_key_broadcast(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner-join a lookup table with one row per key, broadcasting a bounded set of hot keys and shuffling the rest."""
    join_keys = list(join_keys)
    long_series = plan_partition_layout(df, join_keys, len(df.columns)).long
    if long_series is None:
        return df.join(lookup_df, join_keys)
    hot_keys = replace(long_series, others=None)
    return (
        hot_keys.without(df)
        .join(lookup_df, join_keys)
        .unionByName(df.join(F.broadcast(hot_keys.only(lookup_df)), join_keys))
    )


def _join_on_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    return df.join(keys_df, keys_df.columns, how).selectExpr(*map(quoted, df.columns))


def _cuts(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], block_rows: int
) -> DataFrame:
    """Return each key's block upper bounds as the sorted array ``_cuts``, omitting keys that have none."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return (
        df.where(
            F.pmod(F.xxhash64(*order_cols), math.ceil(block_rows / SAMPLES_PER_BLOCK))
            == 0
        )
        .select(*keys, F.struct(*order_cols).alias("_place"), rank.alias("_rank"))
        .where(F.col("_rank") % SAMPLES_PER_BLOCK == 0)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("_place")).alias("_cuts"))
    )


def _boundary_columns(order_cols: Sequence[str]) -> list[Column]:
    return [
        F.col("_cuts")[name].alias(f"_cuts_{index}")
        for index, name in enumerate(order_cols)
    ]


def _assign_blocks_by_binary_search(
    df: DataFrame, order_cols: Sequence[str], max_boundaries: int
) -> DataFrame:
    """Set each row's block ID to the number of boundaries that sort before it."""
    assigned_df = df.withColumn(BLOCK_COL, F.lit(0))
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate = f"{BLOCK_COL} + {1 << bit}"
        assigned_df = assigned_df.withColumn(
            BLOCK_COL,
            F.expr(
                f"if({_is_after_boundary_sql(order_cols, f'{candidate} - 1')}, {candidate}, {BLOCK_COL})"
            ),
        )
    return assigned_df


def _split_sections(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], block_rows: int
) -> DataFrame:
    """Split each ``_section`` into blocks, numbered consecutively across the whole series."""
    section_keys = [*keys, "_section"]
    num_blocks = F.zeroifnull(F.array_size("_cuts")) + 1
    boundaries_df = materialize(
        df.select(*section_keys)
        .distinct()
        .join(_cuts(df, section_keys, order_cols, block_rows), section_keys, "left")
        # Drop the last boundary so that a section's final block is long enough to supply overlap rows.
        .withColumn("_cuts", F.slice("_cuts", 1, F.array_size("_cuts") - 1))
        .withColumn(
            "_first",
            F.sum(num_blocks).over(Window.partitionBy(*keys).orderBy("_section"))
            - num_blocks,
        )
        .select(
            *section_keys,
            "_first",
            num_blocks.alias("_blocks"),
            *_boundary_columns(order_cols),
        )
    )
    assigned_df = _assign_blocks_by_binary_search(
        df.join(boundaries_df, section_keys),
        order_cols,
        boundaries_df.agg(F.max("_blocks")).first()[0] or 0,
    )
    return assigned_df.selectExpr(
        *map(quoted, df.drop("_section").columns),
        f"int(_first + {BLOCK_COL}) AS {BLOCK_COL}",
    )


def _identify_long_series(
    sorted_counts_df: DataFrame, keys: Sequence[str]
) -> tuple[Column | DataFrame, DataFrame | None, int]:
    """Return the ``members``, ``others`` and ``rows`` fields of ``LongSeries``.

    With a composite key, the predicate matches every combination of the listed key values. Any short series
    matched this way simply gets one block.
    """
    top_series = sorted_counts_df.take(MOST_LISTED_SERIES + 1)
    if all(isinstance(value, int | str) for value in top_series[0]):
        values_by_key = {
            key: sorted({series[key] for series in top_series}) for key in keys
        }
        if math.prod(map(len, values_by_key.values())) <= MOST_LISTED_SERIES:
            predicate = reduce(
                and_, [F.col(key).isin(values) for key, values in values_by_key.items()]
            )
            return predicate, None, sum(series["_rows"] for series in top_series)
    counts_df = materialize(sorted_counts_df)
    num_series, total_rows = counts_df.agg(F.count("*"), F.sum("_rows")).first()
    if num_series <= MOST_SPLIT_SERIES:
        return counts_df.select(*keys), None, total_rows
    members_df = materialize(
        counts_df.orderBy(F.desc("_rows")).limit(MOST_SPLIT_SERIES).select(*keys)
    )
    return (
        members_df,
        materialize(counts_df.select(*keys).join(members_df, list(keys), "left_anti")),
        total_rows,
    )


def _is_after_boundary_sql(order_cols: Sequence[str], boundary_index_sql: str) -> str:
    """Build a SQL predicate for whether a row sorts after the given boundary, or null if that boundary does not exist."""
    pairs = [
        (quoted(name), f"get(_cuts_{index}, {boundary_index_sql})")
        for index, name in enumerate(order_cols)
    ]
    return (
        "CASE "
        + " ".join(
            f"WHEN {column} != {boundary} THEN {column} > {boundary}"
            for column, boundary in pairs
        )
        + " END"
    )
