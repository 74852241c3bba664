"""Streaming MACD, RSI and Bollinger bands for each quote.

Per-key streaming state would route all new quotes of a hot key through one task. Instead, each batch prepends
the last few quotes of every series and runs the regular batch operators, which can split a series across tasks.
These trailing quotes are committed together with the batch's output.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.numeric import finite_or_null
from tidemark.operators.blocks import BLOCK_COL
from tidemark.operators.cleaning import QUOTE_COLUMNS, QUOTE_SCHEMA
from tidemark.operators.indicators import BOLLINGER_WINDOW, bollinger_bands, rsi
from tidemark.operators.profiling import tail
from tidemark.operators.reshaping import double_columns_ddl
from tidemark.operators.series import SeriesFrame, SeriesSpec, order_series
from tidemark.operators.smoothing import DEFAULT_SPANS, macd
from tidemark.session import materialize
from tidemark.sources.store import Store, UpsertTable
from tidemark.streaming.runner import exclude_seen_rows, start_stream

_TABLE_NAME = "live_indicators"
_INDICATOR_COLUMNS = ("macd", "macd_signal", "rsi_14", "bb_upper", "bb_lower")
_ROWS_SCHEMA = f"{QUOTE_SCHEMA}, late boolean, {double_columns_ddl(_INDICATOR_COLUMNS)}"
_STATE_SCHEMA = f"{QUOTE_SCHEMA}, batch bigint, received_at timestamp_ntz, {double_columns_ddl(DEFAULT_SPANS.state)}"
_ARRIVAL_ORDER_SPEC = SeriesSpec(
    keys=("series_id",), order=("batch", "received_at", "quote_id")
)
_ARRIVAL_COLUMNS = (*QUOTE_COLUMNS, "batch", "received_at")


@dataclass(frozen=True)
class LiveIndicatorTable:
    """An append-only table with one row per valid quote, tolerating out-of-order and duplicate delivery.

    A quote is ``late`` if it arrives after one with a later event time. It gets null indicators and affects no other rows.
    """

    store: Store
    period: str = "month"

    def start(
        self, quotes_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        valid_df = quotes_df.withColumn("x", finite_or_null("price")).dropna(
            subset=["quoted_at", "x"]
        )
        return start_stream(
            valid_df,
            self.store,
            _TABLE_NAME,
            self._append,
            trigger_interval,
            store_batches=False,
        )

    def read(self) -> DataFrame:
        return self._table.read()

    @property
    def _table(self) -> UpsertTable:
        return UpsertTable(
            self.store,
            _TABLE_NAME,
            _ROWS_SCHEMA,
            (),
            "quoted_at",
            self.period,
            gather=False,
        )

    def _append(self, quotes_df: DataFrame, batch_id: int) -> None:
        tails_df = self.store.read_last(_TABLE_NAME, _STATE_SCHEMA, "tails")
        new_df = exclude_seen_rows(quotes_df, self._table, ["quote_id"]).withColumn(
            "batch", F.lit(batch_id)
        )
        flagged_series = _deduplicate_and_flag_late(
            new_df.select(*_ARRIVAL_COLUMNS).union(tails_df.select(*_ARRIVAL_COLUMNS))
        )

        def with_indicators(series: SeriesFrame) -> DataFrame:
            batch_series = (
                bollinger_bands(rsi(series))
                .drop("bb_width")
                .where(F.col("batch") == batch_id)
            )
            return macd(
                batch_series, history=tail(tails_df, _ARRIVAL_ORDER_SPEC, 1)
            ).rows

        # An unsplit series stays in its task: late quotes go in a second block, after the on-time rows they could affect.
        unsplit_df = flagged_series.whole.withColumn(
            BLOCK_COL, F.col("late").cast("int")
        )
        result_df = with_indicators(
            replace(flagged_series, whole=unsplit_df, blocks=None)
        )
        if flagged_series.blocks is not None:
            split_df = flagged_series.split.drop(BLOCK_COL)
            result_df = result_df.unionByName(
                with_indicators(
                    order_series(split_df.where("NOT late"), _ARRIVAL_ORDER_SPEC)
                )
            )
            result_df = result_df.unionByName(
                split_df.where("late"), allowMissingColumns=True
            )
        null_if_late = {
            name: F.when(~F.col("late"), F.col(name))
            for name in (*_INDICATOR_COLUMNS, *DEFAULT_SPANS.state)
        }
        result_df = materialize(result_df.withColumns(null_if_late))

        on_time_df = result_df.where("NOT late").select(*tails_df.columns)
        self._table.upsert(
            result_df,
            batch_id,
            tails=tail(
                tails_df.union(on_time_df), _ARRIVAL_ORDER_SPEC, BOLLINGER_WINDOW
            ),
        )


def _deduplicate_and_flag_late(quotes_df: DataFrame) -> SeriesFrame:
    """Deduplicate the quotes, order them by arrival and add the ``late`` flag."""
    series = order_series(
        quotes_df,
        _ARRIVAL_ORDER_SPEC,
        deduplicate=lambda df: df.dropDuplicates(["series_id", "quote_id"]),
    )
    return (
        series.running_max({"_newest": "quoted_at"})
        .with_sql({"late": "quoted_at < _newest"})
        .drop("_newest")
    )
