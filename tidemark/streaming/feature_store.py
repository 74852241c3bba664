"""An incrementally updated quote feature table that handles late-arriving data."""

import datetime
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.blocks import join_with_hot_key_broadcast
from tidemark.operators.cleaning import (
    QUOTE_COLUMNS,
    QUOTE_SCHEMA,
    QUOTE_SPEC,
    clean_quotes,
)
from tidemark.operators.indicators import (
    RSI_WINDOW,
    lags,
    momentum,
    with_rolling_stats,
    rsi,
)
from tidemark.operators.profiling import tail
from tidemark.operators.reshaping import double_columns_ddl, union
from tidemark.operators.series import order_series
from tidemark.operators.smoothing import DEFAULT_SPANS, macd
from tidemark.session import materialize, temporary_tables
from tidemark.sources.store import Store, UpsertTable
from tidemark.streaming.runner import start_stream, deduplicate_batch

_TABLE_NAME = "quote_features"
_WARMUP_ROWS = RSI_WINDOW
_LOOKBACK_DAYS = 60
_WINDOW_FEATURES = ("lag_1", "roll_mean_5", "rsi_14")
_SCHEMA = f"{QUOTE_SCHEMA}, {double_columns_ddl([*_WINDOW_FEATURES, 'macd'])}, streak bigint, {double_columns_ddl(DEFAULT_SPANS.state)}"


@dataclass(frozen=True)
class QuoteFeatureStore:
    """A feature table with one row per timestamped quote, equivalent to a full recompute over all quotes received.

    Every row also stores the state needed to resume from it, so a series is recomputed only from its
    earliest new quote onward, and only those rows are written. The last rows of each series
    are kept in a separate snapshot, so the cost of a batch does not grow with the history.
    """

    store: Store
    period: str = "month"

    def start(
        self, quotes_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return start_stream(
            quotes_df,
            self.store,
            "quote_feed",
            lambda batch_df, _: self.apply(batch_df),
            trigger_interval,
        )

    @temporary_tables()
    def apply(self, quotes_df: DataFrame) -> None:
        """Upsert features for a batch of quotes. Quotes already stored are ignored, so this is idempotent."""
        new_df = deduplicate_batch(
            clean_quotes(quotes_df), replace(self._table, keys=()), ["quote_id"]
        )
        (start_date,) = new_df.agg(
            F.trunc(
                F.date_sub(F.to_date(F.min("quoted_at")), _LOOKBACK_DAYS), self.period
            )
        ).first()
        if start_date is None:
            return
        first_new_df = materialize(
            new_df.groupBy(*QUOTE_SPEC.keys).agg(
                F.min(F.struct(*QUOTE_SPEC.order)).alias("_first_new")
            )
        )
        tails_df = self.store.read_last(_TABLE_NAME, _SCHEMA, "tails")
        warmup_df, stale_df = self._stored_around(first_new_df, tails_df, start_date)
        updated_df = materialize(
            _compute_incremental_features(
                warmup_df, stale_df.unionByName(new_df)
            ).select(*tails_df.columns, "_may_end")
        )
        unaffected_tails_df = tails_df.join(
            first_new_df, list(QUOTE_SPEC.keys), "left_anti"
        )
        tail_candidates_df = union(
            [
                updated_df.where("_may_end").drop("_may_end"),
                warmup_df,
                unaffected_tails_df,
            ]
        )
        self._table.upsert(
            updated_df, tails=tail(tail_candidates_df, QUOTE_SPEC, _WARMUP_ROWS)
        )

    def read(self) -> DataFrame:
        return self._table.read().drop(*DEFAULT_SPANS.state)

    @property
    def _table(self) -> UpsertTable:
        return UpsertTable(
            self.store,
            _TABLE_NAME,
            _SCHEMA,
            ("quote_id",),
            "quoted_at",
            self.period,
            gather=False,
        )

    def _stored_around(
        self, first_new_df: DataFrame, tails_df: DataFrame, start_date: datetime.date
    ) -> tuple[DataFrame, DataFrame]:
        """Return the warm-up rows before each series' first new quote, and the stored quotes after it.

        The partitions from ``start_date`` onward and ``tails_df`` almost always contain them. Older partitions are
        scanned only for a series with too few recent rows before a late quote.
        """

        def flag_earlier_rows(stored_df: DataFrame) -> DataFrame:
            is_earlier = F.struct(*QUOTE_SPEC.order) < F.col("_first_new")
            return join_with_hot_key_broadcast(
                stored_df, first_new_df, QUOTE_SPEC.keys
            ).select(*tails_df.columns, is_earlier.alias("_is_earlier"))

        recent_df = materialize(
            flag_earlier_rows(
                self._table.read_since(start_date).union(
                    tails_df.where(F.col("quoted_at") < start_date)
                )
            )
        )
        # Only the first row of a series has streak 1, so if it is present there is no older history to read.
        needs_history = (F.count_if("_is_earlier") < _WARMUP_ROWS) & (
            F.min("streak") > 1
        )
        sparse_series_df = (
            recent_df.groupBy(*QUOTE_SPEC.keys)
            .agg(needs_history.alias("_falls_short"))
            .where("_falls_short")
        )
        earlier_df = tail(recent_df.where("_is_earlier"), QUOTE_SPEC, _WARMUP_ROWS)
        if not sparse_series_df.isEmpty():
            history_df = flag_earlier_rows(
                join_with_hot_key_broadcast(
                    self._table.read(), materialize(sparse_series_df), QUOTE_SPEC.keys
                )
            )
            earlier_df = earlier_df.join(
                sparse_series_df, list(QUOTE_SPEC.keys), "left_anti"
            ).unionByName(history_df.where("_is_earlier"))
        warmup_df = materialize(
            tail(earlier_df.drop("_is_earlier"), QUOTE_SPEC, _WARMUP_ROWS)
        )
        return warmup_df, recent_df.where("NOT _is_earlier").select(*QUOTE_COLUMNS)


def _compute_incremental_features(
    warmup_df: DataFrame, quotes_df: DataFrame
) -> DataFrame:
    """Compute features for ``quotes_df``, resuming each series from its preceding rows in ``warmup_df``.

    ``_may_end`` flags the last rows of each series or block, so only those need sorting to find the new tails.
    """
    warmup_quotes_df = warmup_df.select(
        *QUOTE_COLUMNS, F.col("streak").alias("_stored_streak")
    )
    series = order_series(
        warmup_quotes_df.unionByName(quotes_df, allowMissingColumns=True), QUOTE_SPEC
    ).reaching("x", _WARMUP_ROWS)
    series = series.with_columns(
        {"_may_end": F.lead(F.lit(False), _WARMUP_ROWS, True).over(series.window)}
    )
    series = (
        momentum(rsi(with_rolling_stats(lags(series, [1]), [5])))
        .with_sql({"_earlier_runs": "_stored_streak - streak"})
        .carry_forward({"_earlier_runs": "_earlier_runs"})
        .where(F.col("_stored_streak").isNull())
        .select(
            "x",
            "_may_end",
            *_WINDOW_FEATURES,
            F.expr("streak + coalesce(_earlier_runs, 0) AS streak"),
        )
    )
    return macd(series, history=tail(warmup_df, QUOTE_SPEC, 1)).rows
