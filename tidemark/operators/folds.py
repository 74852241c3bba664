"""Expanding-window cross-validation: each fold validates on one block and trains on all earlier rows."""

import datetime
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import to_flag, total
from tidemark.operators.series import SeriesFrame, SeriesSpec, order_series

TUNING_FOLDS = 3
EVALUATION_FOLDS = 5

# Fold number for the initial rows, which are in every training set and no validation set.
TRAINING_ONLY = -1


def assign_fold(position: Column, row_count: Column, num_folds: Column | int) -> Column:
    """Return the validation fold for a zero-based row position, or null if there are too few rows.

    The folds are the last ``num_folds`` blocks of ``row_count div (num_folds + 1)`` rows.
    """
    fold_size = F.nullif(
        F.call_function("div", row_count, F.lit(num_folds) + 1), F.lit(0)
    )
    fold = num_folds - 1 - F.call_function("div", row_count - 1 - position, fold_size)
    return F.when(fold < 0, TRAINING_ONLY).otherwise(fold).cast("int")


def describe_folds(
    series: SeriesFrame, fold_counts: tuple[int, ...] = (TUNING_FOLDS, EVALUATION_FOLDS)
) -> DataFrame:
    """Return the size and time boundaries of each fold, per series and fold count ``n_splits``."""
    time_col = series.spec.order[0]
    group_keys = [*series.keys, "n_splits"]
    indexed_df = series.numbered("_position").with_totals(_n=F.count("*")).rows
    folds_df = (
        indexed_df.withColumn("n_splits", F.explode(F.lit(list(fold_counts))))
        .groupBy(
            *group_keys,
            assign_fold(F.col("_position"), F.col("_n"), F.col("n_splits")).alias(
                "fold"
            ),
        )
        .agg(
            F.min("_position").alias("train_rows"),
            F.count("*").alias("valid_rows"),
            F.min(time_col).alias("valid_start"),
            F.max(time_col).alias("valid_end"),
        )
    )
    return (
        folds_df.withColumn(
            "train_end",
            F.lag("valid_end").over(Window.partitionBy(*group_keys).orderBy("fold")),
        )
        .where(F.col("fold") > TRAINING_ONLY)
        .select(
            *group_keys,
            "fold",
            "train_rows",
            "valid_rows",
            "train_end",
            "valid_start",
            "valid_end",
        )
    )


@dataclass(frozen=True)
class DateFolds:
    """Folds for pooled series, split by date so that a fold's training and validation sets share no date."""

    starts: tuple[datetime.date, ...]
    day: str = "dates"

    @classmethod
    def of(cls, rows: DataFrame, num_folds: int, day: str = "dates") -> "DateFolds":
        """Use the last ``num_folds`` blocks of ``n div (num_folds + 1)`` distinct dates as folds; none if that is 0."""
        # Collecting is safe: the number of distinct dates is bounded by the calendar, not the table size.
        dates_df = (
            rows.select(day)
            .distinct()
            .agg(F.sort_array(F.collect_list(day)).alias("dates"))
        )
        fold_size_df = dates_df.selectExpr(
            "dates", f"int(size(dates) div {num_folds + 1}) AS block"
        ).where("block > 0")
        start_dates = fold_size_df.selectExpr(
            *[
                f"element_at(dates, -block * {num_folds - fold})"
                for fold in range(num_folds)
            ]
        ).first()
        return cls(tuple(start_dates or ()), day)

    @property
    def numbers(self) -> range:
        return range(len(self.starts))

    @property
    def fold(self) -> Column:
        """The validation fold of each row, or ``TRAINING_ONLY``."""
        return total(
            [
                F.lit(TRAINING_ONLY),
                *[to_flag(F.col(self.day) >= start) for start in self.starts],
            ]
        )

    def trains(self, fold: int) -> Column:
        return F.col(self.day) < self.starts[fold]

    def validates(self, fold: int) -> Column:
        return self.fold == fold


def assign_contiguous_blocks(
    rows: DataFrame, order_cols: tuple[str, ...], num_blocks: int
) -> Column:
    """Assign ordered rows to ``num_blocks`` contiguous, equal-sized blocks. Leading blocks may have one extra row.

    Only the order columns are sorted, to find the block boundaries. The full rows are not shuffled.
    """
    indexed_series = (
        order_series(rows.select(*order_cols), SeriesSpec((), order_cols))
        .numbered("_at")
        .with_totals(_n=F.count("*"))
    )
    start_positions_sql = ", ".join(
        f"{block} * (_n div {num_blocks}) + least({block}, _n % {num_blocks})"
        for block in range(1, num_blocks)
    )
    boundaries = (
        indexed_series.rows.where(f"_at IN ({start_positions_sql})")
        .select(*order_cols)
        .collect()
    )

    def is_at_or_after(boundary: Row) -> Column:
        boundary_key = [
            F.lit(boundary[name]).cast(rows.schema[name].dataType).alias(name)
            for name in order_cols
        ]
        return to_flag(F.struct(*order_cols) >= F.struct(*boundary_key))

    return total([F.lit(0), *map(is_at_or_after, boundaries)])
