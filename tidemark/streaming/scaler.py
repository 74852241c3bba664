"""Pooled scaler statistics and missing-value counts, updated incrementally from streaming training rows."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.cleaning import (
    VALUES_COL,
    FINGERPRINT_COLUMNS,
    fingerprint_rows,
    get_value_columns,
)
from tidemark.operators.reshaping import POSITION_COL, melt, name_at
from tidemark.sources.store import Store, UpsertTable
from tidemark.streaming.runner import start_stream, deduplicate_batch

_TABLE_NAME = "running_scaler"
_DEDUP_KEY_TYPES = {
    "series_id": "bigint",
    "dates": "date",
    **dict.fromkeys(FINGERPRINT_COLUMNS, "bigint"),
}
_SCHEMA = "feature string, n bigint, n_missing bigint, mean double, variance double, low double, high double"


@dataclass(frozen=True)
class RunningScaler:
    """Running statistics per value column, over deduplicated rows with a non-null date. Missing values count as 0.

    Each batch commits the merged moments and the fingerprints of its new rows, which are used to deduplicate later batches.
    """

    store: Store
    period: str = "month"

    def start(
        self, daily_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        columns = get_value_columns(daily_df)
        fingerprinted_df = fingerprint_rows(
            daily_df.where("dates IS NOT NULL"), packed=columns
        )
        return start_stream(
            fingerprinted_df,
            self.store,
            _TABLE_NAME,
            partial(self._merge, columns),
            trigger_interval,
        )

    def read(self) -> DataFrame:
        scale_expr = "if(low < high, sqrt(variance), 1) AS scale"
        return self._moments().selectExpr(
            "feature", "n", "n_missing", "mean", scale_expr
        )

    def _moments(self) -> DataFrame:
        return self.store.read_last(_TABLE_NAME, _SCHEMA, "moments")

    def _merge(self, columns: list[str], daily_df: DataFrame, batch_id: int) -> None:
        seen_table = UpsertTable(
            self.store,
            _TABLE_NAME,
            ", ".join(map(" ".join, _DEDUP_KEY_TYPES.items())),
            (),
            "dates",
            self.period,
        )
        new_df = deduplicate_batch(daily_df, seen_table, list(_DEDUP_KEY_TYPES))
        x = F.nanvl("x", F.lit(0.0))
        moments = F.struct(
            F.count("*"),
            F.count_if(F.isnan("x")),
            F.avg(x),
            F.var_pop(x),
            F.min(x),
            F.max(x),
        )
        batch_moments_df = (
            melt(new_df, [], columns, VALUES_COL)
            .groupBy(POSITION_COL)
            .agg(moments.alias("moments"))
        )
        combined_df = self._moments().union(
            batch_moments_df.select(name_at(columns), "moments.*")
        )
        feature_window = Window.partitionBy("feature")
        pooled_mean = F.sum(F.col("n") * F.col("mean")).over(feature_window) / F.sum(
            "n"
        ).over(feature_window)
        merged_df = (
            combined_df.withColumn("pooled", pooled_mean)
            .groupBy("feature")
            .agg(
                F.sum("n").alias("n"),
                F.sum("n_missing").alias("n_missing"),
                F.max("pooled").alias("mean"),
                F.expr("sum(n * (variance + pow(mean - pooled, 2))) / sum(n)").alias(
                    "variance"
                ),
                F.min("low").alias("low"),
                F.max("high").alias("high"),
            )
        )
        seen_table.upsert(new_df, batch_id, moments=merged_df)
