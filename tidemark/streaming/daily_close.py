"""Daily close per series, updated incrementally from the quote stream."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.resampling import get_last_quote_per_day, filter_tradable_quotes
from tidemark.sources.store import Store, UpsertTable
from tidemark.streaming.runner import start_stream, deduplicate_batch

_TABLE_NAME = "daily_closes"
_KEY_COLUMNS = ("series_id", "dates")
_SCHEMA = "series_id bigint, dates date, n_quotes bigint, quoted_at timestamp_ntz, quote_id bigint, x double"


@dataclass(frozen=True)
class DailyCloseTable:
    """A table with one row per series and business day with quotes. Late quotes update their day with no lateness limit."""

    store: Store
    period: str = "month"

    def start(
        self, quotes_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return start_stream(
            filter_tradable_quotes(quotes_df),
            self.store,
            _TABLE_NAME,
            self._merge,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        return self._table.read().selectExpr(
            *_KEY_COLUMNS, "n_quotes", "x AS close", "quoted_at AS closed_at"
        )

    @property
    def _table(self) -> UpsertTable:
        return UpsertTable(
            self.store, _TABLE_NAME, _SCHEMA, _KEY_COLUMNS, "dates", self.period
        )

    def _merge(self, quotes_df: DataFrame, batch_id: int) -> None:
        """Upsert the daily closes, treating each stored close as a candidate quote weighted by its quote count."""
        seen_table = UpsertTable(
            self.store,
            _TABLE_NAME,
            "quote_id bigint, dates date",
            (),
            "dates",
            self.period,
            "counted",
        )
        new_df = deduplicate_batch(quotes_df, seen_table, ["quote_id"])
        existing_df = self._table.read(like=new_df).join(
            new_df.select(*_KEY_COLUMNS).distinct(), list(_KEY_COLUMNS), "left_semi"
        )
        candidates_df = new_df.withColumn("n_quotes", F.lit(1)).unionByName(existing_df)
        self._table.upsert(
            get_last_quote_per_day(candidates_df, F.col("n_quotes")),
            batch_id,
            also={seen_table: new_df},
        )
