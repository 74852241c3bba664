"""Ordered time series operations with skew handling.

A window partitioned by series sends each series to one task, which fails once a single series holds
a large share of the table. ``order_series`` therefore maintains two DataFrames:

* ``whole``: short series, shuffled once by key and processed with regular window functions;
* ``split``: the few long series, split into blocks of consecutive rows that are processed in parallel.

Results stay exact across block boundaries in one of two ways. Fixed-size window frames use overlap
rows copied from neighbouring blocks (``reaching``). Cumulative aggregates are computed within each
block and then merged with the results of the preceding blocks (``running_sum``, ``carry_forward``).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.numeric import quoted
from tidemark.operators import batches
from tidemark.operators.blocks import (
    BLOCK_COL,
    SAMPLES_PER_BLOCK,
    PartitionLayout,
    split_into_blocks,
    plan_partition_layout,
)
from tidemark.session import materialize, get_parallelism

IS_OVERLAP_COL = "_borrowed"
_DUMMY_KEY_COL = "_series"

RowStep = Callable[[DataFrame], DataFrame]
BlockStep = Callable[[Iterator[pa.Table]], Iterator[pa.Table]]
ContextStep = Callable[[pa.Table, pa.Table], Iterable[pa.Table]]


@dataclass(frozen=True)
class SeriesSpec:
    """The key columns that identify a series and the columns that order its rows.

    ``order`` is the time column followed by any tie-breakers. Together they are unique within a series,
    and neither they nor the keys are null. Without keys, the whole table is treated as one series with
    the constant key ``_series``.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]


@dataclass(frozen=True)
class _Overlap:
    """The number of overlap rows before and after each block, and the columns that are valid on them."""

    back: int
    ahead: int
    columns: frozenset[str]


@dataclass(frozen=True)
class SeriesFrame:
    """A collection of ordered series. Build one with ``order_series`` and read it with ``rows``."""

    spec: SeriesSpec
    layout: PartitionLayout
    whole: DataFrame
    blocks: DataFrame | None = None
    overlap: _Overlap | None = None
    stored: bool = False

    @property
    def keys(self) -> list[str]:
        return list(self.spec.keys)

    @property
    def partitions(self) -> int:
        return self.layout.partitions

    @property
    def window(self) -> WindowSpec:
        """An ordered window over one block. Call ``reaching`` before using it to access other rows."""
        return Window.partitionBy(*self.keys, BLOCK_COL).orderBy(*self.spec.order)

    @property
    def window_sql(self) -> str:
        """``window`` as a SQL string."""
        return _window_sql([*self.keys, BLOCK_COL], self.spec.order, reverse=False)

    @property
    def split(self) -> DataFrame | None:
        """The rows of the long series with their block numbers, or None if there are no long series."""
        return (
            self.blocks.where(~F.col(IS_OVERLAP_COL)).drop(IS_OVERLAP_COL)
            if self.overlap
            else self.blocks
        )

    @property
    def rows(self) -> DataFrame:
        """All rows as a plain DataFrame."""
        combined_df = (
            self.whole if self.blocks is None else self.whole.unionByName(self.split)
        )
        return combined_df.drop(BLOCK_COL)

    def transform(self, func: RowStep) -> SeriesFrame:
        """Add, update or drop columns. ``func`` must preserve every row and the key and order columns."""
        blocks_df = None if self.blocks is None else func(self.blocks)
        return replace(self, whole=func(self.whole), blocks=blocks_df, stored=False)

    def with_columns(self, columns: dict[str, Column]) -> SeriesFrame:
        series = (
            self._own_rows()
            if self.overlap and self.overlap.columns & columns.keys()
            else self
        )
        return series.transform(lambda df: df.withColumns(columns))

    def with_sql(self, columns: dict[str, str]) -> SeriesFrame:
        """Like ``with_columns``, but for row-level SQL expressions, which are cheap to recompute."""
        return replace(
            self._own_rows().transform(lambda df: _with_sql_columns(df, columns)),
            stored=self.stored,
        )

    def drop(self, *names: str) -> SeriesFrame:
        return replace(self.transform(lambda df: df.drop(*names)), stored=self.stored)

    def select(self, *columns: Column | str) -> SeriesFrame:
        """Select the given columns along with the key and order columns."""
        return self._own_rows().transform(
            lambda df: df.select(*self.keys, BLOCK_COL, *self.spec.order, *columns)
        )

    def where(self, condition: Column) -> SeriesFrame:
        """Filter each series to a prefix or suffix. Gaps would leave blocks too short to supply overlap rows."""
        return replace(
            self._own_rows().transform(lambda df: df.where(condition)),
            stored=self.stored,
        )

    def long_series(self) -> SeriesFrame:
        """Return only the series that are split into blocks."""
        return replace(self, whole=self.whole.limit(0))

    def settled(self) -> SeriesFrame:
        """Materialize the blocks so that they can be reused without recomputation."""
        if self.blocks is None or self.stored:
            return self
        return replace(self, blocks=materialize(self.split), overlap=None, stored=True)

    def materialized(self) -> SeriesFrame:
        """Materialize both short and long series, for operations that read them several times."""
        return replace(
            self.settled(),
            whole=materialize(self.whole.drop(BLOCK_COL)).withColumn(
                BLOCK_COL, F.lit(0)
            ),
        )

    def reaching(self, column: str, back: int = 0, ahead: int = 0) -> SeriesFrame:
        """Overlap blocks so ``window`` can read ``column`` on ``back`` preceding and ``ahead`` following rows."""
        current = self.overlap
        if self.blocks is None or (
            current
            and column in current.columns
            and back <= current.back
            and ahead <= current.ahead
        ):
            return self
        # Copy extra overlap rows so that chained indicators can share one shuffle.
        back = max(back, SAMPLES_PER_BLOCK) if back else 0
        base_df = self.settled().blocks
        blocks_df = base_df.withColumn(IS_OVERLAP_COL, F.lit(False))
        for num_rows, direction in ((back, 1), (ahead, -1)):
            if num_rows:
                blocks_df = blocks_df.unionByName(
                    self._lent_rows(base_df, num_rows, direction)
                )
        overlap = _Overlap(back, ahead, frozenset(base_df.columns))
        return replace(
            self, blocks=self._by_block(blocks_df), overlap=overlap, stored=False
        )

    def running_sum(
        self, exprs: dict[str, str], within: Sequence[str] = ()
    ) -> SeriesFrame:
        """Add cumulative sums of SQL expressions, partitioned by series and the ``within`` columns."""
        return self._accumulate(
            exprs, "sum({})", "coalesce({own} + {earlier}, {own}, {earlier})", within
        )

    def running_max(self, exprs: dict[str, str]) -> SeriesFrame:
        """Add the cumulative maximum of each SQL expression."""
        return self._accumulate(exprs, "max({})", "greatest({own}, {earlier})")

    def numbered(
        self, name: str, start: int = 0, within: Sequence[str] = ()
    ) -> SeriesFrame:
        """Add a row number, partitioned by series and the ``within`` columns."""
        counted = self.running_sum({name: "1"}, within)
        return replace(
            counted.with_columns({name: F.col(name) + (start - 1)}),
            stored=counted.stored,
        )

    def carry_forward(self, columns: dict[str, str]) -> SeriesFrame:
        """Forward-fill each named column with the last non-null value of its source at or before the row."""
        return self.carry(columns, {})

    def carry_backward(self, columns: dict[str, str]) -> SeriesFrame:
        """Backward-fill each named column with the first non-null value of its source at or after the row."""
        return self.carry({}, columns)

    def carry(self, forward: dict[str, str], backward: dict[str, str]) -> SeriesFrame:
        """Apply ``carry_forward`` and ``carry_backward`` in one pass over the blocks of long series."""
        sources = {
            name: quoted(source) for name, source in (forward | backward).items()
        }
        return self._accumulate(
            sources,
            "last({}, true)",
            "coalesce({own}, {earlier})",
            backward=list(backward),
        )

    def with_totals(self, **aggregates: Column) -> SeriesFrame:
        """Add series-level aggregates to every row. Each must be a single aggregate function."""
        full_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        short_df = self.whole.withColumns(
            {name: expr.over(full_window) for name, expr in aggregates.items()}
        )
        if self.blocks is None:
            return replace(self, whole=short_df)
        series = self.settled()
        totals_df = series.blocks.groupBy(*self.keys).agg(
            *[expr.alias(name) for name, expr in aggregates.items()]
        )
        return replace(series.join(materialize(totals_df)), whole=short_df)

    def join(self, per_series_df: DataFrame) -> SeriesFrame:
        """Left-join one row per series. Long series use a broadcast join if there are few, else a per-block join."""
        short_df = self.whole.join(per_series_df, self.keys, "left")
        if self.blocks is None:
            return replace(self, whole=short_df)
        if self.layout.long.are_few:
            blocks_df = self.split.join(
                F.broadcast(self.layout.long.only(per_series_df)), self.keys, "left"
            )
            return replace(self, whole=short_df, blocks=blocks_df, overlap=None)
        series = self.settled()
        block_keys = [*self.keys, BLOCK_COL]
        per_block_df = (
            series.blocks.select(*block_keys).distinct().join(per_series_df, self.keys)
        )
        return replace(
            series,
            whole=short_df,
            blocks=series.blocks.join(per_block_df, block_keys, "left"),
        )

    def map_whole(self, func: BlockStep, schema: StructType | str) -> DataFrame:
        """Apply ``func`` to each partition of short series, passing one sorted Arrow table per series."""
        return self._map(self.whole, self.keys, func, schema)

    def map_many(self, func: BlockStep, schema: StructType | str) -> DataFrame:
        """Like ``map_whole``, but each table holds many concatenated series, which suits a cheap ``func``."""
        return self._map(self.whole, self.keys, func, schema, singly=False)

    def map_split(self, func: BlockStep, schema: StructType | str) -> DataFrame:
        """Apply ``func`` to each partition of long series, passing one sorted Arrow table per block."""
        return self._map(self.split, [*self.keys, BLOCK_COL], func, schema)

    def map_beside(
        self, per_block_df: DataFrame, func: ContextStep, schema: StructType
    ) -> DataFrame:
        """Apply ``func`` to each long-series block, including any overlap rows, and its ``per_block_df`` row."""
        block_cols = self.blocks.columns
        context_cols = per_block_df.columns
        time_col = self.spec.order[0]

        def apply_with_context(blocks: Iterator[pa.Table]) -> Iterator[pa.Table]:
            # The ``per_block_df`` row has a null time, so it sorts first in its block.
            for table in blocks:
                if len(table) > 1 and not table[time_col][0].is_valid:
                    yield from func(
                        table.slice(1).select(block_cols),
                        table.slice(0, 1).select(context_cols),
                    )

        # Spark skips the shuffle after a union of co-partitioned inputs, so AQE must not repartition either one.
        block_keys = [*self.keys, BLOCK_COL]
        blocks_df, context_df = (
            df.repartition(self.partitions, *block_keys)
            for df in (self.blocks, materialize(per_block_df))
        )
        return self._map(
            blocks_df.unionByName(context_df, allowMissingColumns=True),
            block_keys,
            apply_with_context,
            schema,
        )

    def key_schema(self, extra_ddl: str) -> StructType:
        """Return a schema of the key columns followed by the columns in ``extra_ddl``."""
        return batches.build_output_schema(self.whole, self.keys, extra_ddl)

    def _map(
        self,
        df: DataFrame,
        group_cols: list[str],
        func: BlockStep,
        schema: StructType | str,
        singly: bool = True,
    ) -> DataFrame:
        def map_groups(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if singly:
                return batches.rebatch(
                    func(
                        map(
                            pa.Table.from_batches,
                            batches.groups(record_batches, group_cols),
                        )
                    )
                )
            return batches.rebatch(
                func(batches.align_batches_to_groups(record_batches, group_cols))
            )

        # Spark skips the shuffle and sort if the input is already partitioned and sorted this way.
        sorted_df = df.repartition(self.partitions, *group_cols).sortWithinPartitions(
            *self.keys, BLOCK_COL, *self.spec.order
        )
        return sorted_df.mapInArrow(map_groups, schema)

    def _by_block(self, blocks_df: DataFrame) -> DataFrame:
        """Repartition by block. Narrow rows are compute-heavy for their size, so AQE must not coalesce partitions."""
        return blocks_df.repartition(self.partitions, *self.keys, BLOCK_COL)

    def _own_rows(self) -> SeriesFrame:
        return replace(self, blocks=self.split, overlap=None)

    def _lent_rows(
        self, blocks_df: DataFrame, num_rows: int, direction: int
    ) -> DataFrame:
        """Copy each block's last (direction 1) or first (-1) rows to the blocks that need them as overlap."""
        sort_order = [
            F.desc(name) if direction > 0 else F.asc(name) for name in self.spec.order
        ]
        distance = F.row_number().over(
            Window.partitionBy(*self.keys, BLOCK_COL).orderBy(*sort_order)
        )
        block_offsets = range(1, math.ceil(num_rows / SAMPLES_PER_BLOCK) + 1)
        return (
            blocks_df.withColumn("_distance", distance)
            .where(F.col("_distance") <= num_rows)
            .withColumn(
                BLOCK_COL,
                F.explode(
                    F.array(
                        *[
                            F.col(BLOCK_COL) + direction * offset
                            for offset in block_offsets
                        ]
                    )
                ),
            )
            .withColumn(IS_OVERLAP_COL, F.lit(True))
            .drop("_distance")
        )

    def _accumulate(
        self,
        exprs: dict[str, str],
        agg_template: str,
        merge_template: str,
        within: Sequence[str] = (),
        backward: Sequence[str] = (),
    ) -> SeriesFrame:
        """Compute a cumulative SQL aggregate within each block, then merge in the result of the preceding blocks.

        The aggregate must be associative and ignore nulls. Columns named in ``backward`` accumulate in reverse order.
        """
        group_cols = [*self.keys, *within]
        windows = {
            name: _window_sql(
                [*group_cols, BLOCK_COL], self.spec.order, name in backward
            )
            for name in exprs
        }
        running_exprs = {
            name: f"{agg_template.format(expr)} OVER ({windows[name]} ROWS UNBOUNDED PRECEDING)"
            for name, expr in exprs.items()
        }
        short_df = _with_sql_columns(self.whole, running_exprs)
        if self.blocks is None:
            return replace(self, whole=short_df)

        flag_cols = {
            name: "_is_first" if name in backward else "_is_last" for name in exprs
        }
        flag_exprs = {
            flag_cols[name]: f"lead(false, 1, true) OVER ({windows[name]})"
            for name in exprs
        }
        partial_df = materialize(
            _with_sql_columns(self._by_block(self.split), running_exprs | flag_exprs)
        )
        prefix_cols = {name: quoted(f"_earlier_{name}") for name in exprs}

        def build_prefix_expr(name: str) -> str:
            boundary_agg = agg_template.format(
                f"if({flag_cols[name]}, {quoted(name)}, NULL)"
            )
            series_window = _window_sql(group_cols, [BLOCK_COL], name in backward)
            return f"{boundary_agg} OVER ({series_window} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS {prefix_cols[name]}"

        boundary_df = partial_df.where(" OR ".join(flag_exprs))
        dedup_flag = min(flag_exprs)
        prefix_df = boundary_df.selectExpr(
            *map(quoted, [*group_cols, BLOCK_COL]),
            dedup_flag,
            *map(build_prefix_expr, exprs),
        )
        prefix_df = prefix_df.where(dedup_flag).drop(dedup_flag)
        if self.layout.long.have_few_blocks:
            prefix_df = F.broadcast(prefix_df)
        merge_exprs = {
            name: merge_template.format(own=quoted(name), earlier=prefix_cols[name])
            for name in exprs
        }
        blocks_df = _with_sql_columns(
            partial_df.join(prefix_df, [*group_cols, BLOCK_COL]),
            merge_exprs,
            keep=short_df.columns,
        )
        return replace(
            self, whole=short_df, blocks=blocks_df, overlap=None, stored=True
        )


def order_series(
    df: DataFrame,
    spec: SeriesSpec,
    width: int = 1,
    deduplicate: RowStep | None = None,
    balance: bool = True,
    few_tasks: bool = False,
) -> SeriesFrame:
    """Partition rows into ordered series, splitting those that are too long for one task.

    ``df`` is scanned more than once, so it should be a table or a cheap view of one.
    ``width`` estimates how many values downstream steps process per row; wider rows give smaller blocks.
    ``deduplicate`` removes duplicates by grouping on a superset of the keys. For short series it
    reuses the single shuffle by key, and for long series it aggregates before they are shuffled.
    If ``balance`` is false, series are split only to limit memory use, not to reduce task skew.
    ``few_tasks`` favours large partitions over evenly sized ones.
    """
    if not spec.keys:
        df = df.withColumn(_DUMMY_KEY_COL, F.lit(0))
        spec = SeriesSpec((_DUMMY_KEY_COL,), spec.order)
    layout = plan_partition_layout(df, spec.keys, width, balance, few_tasks)
    short_df = _partition_short_series(df, spec, layout, deduplicate)
    if layout.long is None:
        return SeriesFrame(spec, layout, short_df)
    long_df = (
        materialize(deduplicate(layout.long.only(df)))
        if deduplicate
        else layout.long.only(df)
    )
    return SeriesFrame(
        spec,
        layout,
        short_df,
        split_into_blocks(long_df, spec.keys, spec.order, layout.long),
        stored=True,
    )


def build_aggregated_series(
    df: DataFrame, spec: SeriesSpec, aggregate: RowStep
) -> SeriesFrame:
    """Build series that are short once ``aggregate`` groups them by the keys and other columns, such as the day.

    Short series are shuffled once and aggregated in place. Long series are aggregated before the shuffle by key.
    """
    layout = plan_partition_layout(df, spec.keys)
    short_df = _partition_short_series(df, spec, layout, aggregate)
    if layout.long:
        aggregated_df = aggregate(layout.long.only(df)).repartition(
            layout.partitions, *spec.keys
        )
        short_df = short_df.unionByName(aggregated_df.withColumn(BLOCK_COL, F.lit(0)))
    return SeriesFrame(spec, PartitionLayout(layout.partitions), short_df)


def build_bounded_series(df: DataFrame, spec: SeriesSpec) -> SeriesFrame:
    """Build series known to be short, such as those with one row per day, skipping skew detection."""
    layout = PartitionLayout(get_parallelism(df.sparkSession))
    return SeriesFrame(
        spec,
        layout,
        df.repartition(layout.partitions, *spec.keys).withColumn(BLOCK_COL, F.lit(0)),
    )


def _partition_short_series(
    df: DataFrame, spec: SeriesSpec, layout: PartitionLayout, aggregate: RowStep | None
) -> DataFrame:
    # Layout planning ruled out null keys. Filtering explicitly stops joins adding filters that prevent shuffle reuse.
    df = df.where(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in spec.keys))
    partitioned_df = (layout.long.without(df) if layout.long else df).repartition(
        layout.partitions, *spec.keys
    )
    return (aggregate(partitioned_df) if aggregate else partitioned_df).withColumn(
        BLOCK_COL, F.lit(0)
    )


def _window_sql(
    partition_cols: Sequence[str], order_cols: Sequence[str], reverse: bool
) -> str:
    ordering = ", ".join(
        quoted(name) + (" DESC" if reverse else "") for name in order_cols
    )
    return f"PARTITION BY {', '.join(map(quoted, partition_cols))} ORDER BY {ordering}"


def _with_sql_columns(
    df: DataFrame, columns: dict[str, str], keep: Sequence[str] | None = None
) -> DataFrame:
    exprs = {name: quoted(name) for name in keep or df.columns}
    exprs |= {name: f"{expr} AS {quoted(name)}" for name, expr in columns.items()}
    return df.selectExpr(*exprs.values())
