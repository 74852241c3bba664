"""Standardise features by their training mean and population standard deviation, per series or pooled."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.numeric import as_column, quoted
from tidemark.functions.statistics import scale_of
from tidemark.operators.cleaning import VALUES_COL
from tidemark.operators.reshaping import POSITION_COL, melt, name_at, names_to_array
from tidemark.operators.series import SeriesFrame
from tidemark.session import create_local_df


def fit_scaler(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``mean`` and ``scale`` per key and ``feature`` from ``VALUES_COL``.

    The input must have no missing values. Constant features get a scale of 1.
    """
    grouped = melt(df, keys, columns, VALUES_COL).groupBy(*keys, POSITION_COL)
    return grouped.agg(
        F.count("*").alias("n"), F.avg("x").alias("mean"), scale_of("x").alias("scale")
    ).select(*keys, name_at(columns).alias("feature"), "n", "mean", "scale")


def standardize_by_series(
    series: SeriesFrame, scaler_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the z-score ``z`` per input row and ``feature`` using the series' scaler, or null if it has none.

    The statistics are joined as one array per series before ``VALUES_COL`` is exploded.
    """
    stats_struct = F.struct(
        F.array_position(names_to_array(columns), F.col("feature")), "mean", "scale"
    )
    grouped = scaler_df.where(
        F.array_contains(names_to_array(columns), F.col("feature"))
    ).groupBy(*series.keys)
    joined = series.join(
        grouped.agg(F.sort_array(F.collect_list(stats_struct)).alias("_scaler"))
    )
    id_cols = [*series.keys, *series.spec.order]
    stats = F.get("_scaler", POSITION_COL)
    melted_df = melt(joined.rows, [*id_cols, "_scaler"], columns, VALUES_COL)
    return melted_df.select(
        *id_cols, "feature", ((F.col("x") - stats["mean"]) / stats["scale"]).alias("z")
    )


@dataclass(frozen=True)
class ColumnScaler:
    """Mean and scale used to standardise one column."""

    mean: float = 0.0
    scale: float = 1.0

    def apply(self, value: Column | str) -> Column:
        return (as_column(value) - self.mean) / self.scale

    def restore(self, value: Column | str) -> Column:
        return as_column(value) * self.scale + self.mean


class PooledScaler(dict[str, ColumnScaler]):
    """Mapping from column name to ``ColumnScaler``, shared by all series."""

    @classmethod
    def from_table(cls, scaler_df: DataFrame) -> "PooledScaler":
        """Load the scalers from a table with one row per ``feature``."""
        return cls(
            {
                row.feature: ColumnScaler(row.mean, row.scale)
                for row in scaler_df.collect()
            }
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [(name, scaler.mean, scaler.scale) for name, scaler in self.items()]
        return create_local_df(spark, rows, "feature string, mean double, scale double")

    def standardized(self, columns: Sequence[str]) -> list[str]:
        """Return SQL expressions that standardise the columns and keep their names."""
        scalers = {quoted(name): self[name] for name in columns}
        return [
            f"({name} - ({scaler.mean!r}D)) / {scaler.scale!r}D AS {name}"
            for name, scaler in scalers.items()
        ]
