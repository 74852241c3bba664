"""Streaming inference on unlabelled daily rows using a saved ensemble."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.models.examples import features_to_vector
from tidemark.models.stacking import Ensemble
from tidemark.operators.cleaning import (
    VALUES_COL,
    ARRIVAL_ORDER_SPEC,
    FINGERPRINT_COLUMNS,
    LABEL,
    fingerprint_rows,
    deduplicate_rows,
)
from tidemark.operators.filling import fill_array_gaps
from tidemark.operators.profiling import tail
from tidemark.operators.series import order_series
from tidemark.session import materialize
from tidemark.sources.store import Store, UpsertTable
from tidemark.streaming.runner import start_stream, deduplicate_batch

_TABLE_NAME = "live_forecasts"
_DEDUP_KEYS = ["series_id", "id", *FINGERPRINT_COLUMNS]
_FINGERPRINT_SCHEMA = ", ".join(f"{name} bigint" for name in FINGERPRINT_COLUMNS)
_ROWS_SCHEMA = f"row_id bigint, series_id bigint, id date, n_filled int, {LABEL} double, {_FINGERPRINT_SCHEMA}"
_LATEST_SCHEMA = f"row_id bigint, series_id bigint, {VALUES_COL} array<double>"


@dataclass(frozen=True)
class LiveForecastTable:
    """An append-only table with one forecast per new row with a non-null date. Rows must arrive in ``row_id`` order.

    Missing inputs are forward-filled per series in arrival order, defaulting to 0. Each batch commits its
    forecasts together with the latest inputs of every series, which serve as state for the next batch.
    """

    store: Store
    ensemble: Ensemble
    inputs: Sequence[str]

    def start(
        self, daily_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return start_stream(
            self._compact(daily_df),
            self.store,
            _TABLE_NAME,
            self._append,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        return self._table.read().drop(*FINGERPRINT_COLUMNS)

    def at_once(self, daily_df: DataFrame) -> DataFrame:
        """Compute in batch mode the forecasts that the stream should produce for ``daily_df``."""
        return self._forecast(
            self._filled(deduplicate_rows(self._compact(daily_df)))
        ).drop(*FINGERPRINT_COLUMNS)

    @property
    def _table(self) -> UpsertTable:
        return UpsertTable(self.store, _TABLE_NAME, _ROWS_SCHEMA, (), "id")

    def _compact(self, daily_df: DataFrame) -> DataFrame:
        return fingerprint_rows(
            daily_df.where("dates IS NOT NULL"), packed=self.inputs
        ).withColumnRenamed("dates", "id")

    def _append(self, daily_df: DataFrame, batch_id: int) -> None:
        new_df = deduplicate_batch(deduplicate_rows(daily_df), self._table, _DEDUP_KEYS)
        latest_df = self.store.read_last(_TABLE_NAME, _LATEST_SCHEMA, "latest")
        filled_df = materialize(
            self._filled(new_df.unionByName(latest_df, allowMissingColumns=True))
        )
        latest_df = tail(filled_df.select(*latest_df.columns), ARRIVAL_ORDER_SPEC, 1)
        self._table.upsert(
            self._forecast(filled_df.where("id IS NOT NULL")),
            batch_id,
            latest=latest_df,
        )

    def _filled(self, df: DataFrame) -> DataFrame:
        with_fill_count_df = df.withColumn(
            "n_filled",
            F.expr(
                f"size({VALUES_COL}) - size(array_remove({VALUES_COL}, double('nan')))"
            ),
        )
        return fill_array_gaps(
            order_series(with_fill_count_df, ARRIVAL_ORDER_SPEC, len(self.inputs)),
            backward=False,
        ).rows

    def _forecast(self, df: DataFrame) -> DataFrame:
        predictions_df = self.ensemble.predict(
            features_to_vector(
                df.withColumnRenamed(VALUES_COL, "features"), len(self.inputs)
            )
        )
        return predictions_df.selectExpr(
            "row_id",
            "series_id",
            "id",
            "n_filled",
            f"predicted AS {LABEL}",
            *FINGERPRINT_COLUMNS,
        )
