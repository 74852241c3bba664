"""Training examples: daily rows with a label and their inputs assembled into a ``features`` vector."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from threading import Lock

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.statistics import scale_of
from tidemark.models.binning import BinnedRows, choose_task_count
from tidemark.operators.cleaning import (
    VALUES_COL,
    DAY_ID_COLUMNS,
    LABEL,
    build_day_series,
    get_input_columns,
    require_label,
)
from tidemark.operators.filling import fill_array_gaps, build_filled_day_series
from tidemark.operators.reshaping import pack_columns
from tidemark.operators.scaling import ColumnScaler
from tidemark.session import MAX_CONCURRENT_JOBS, checkpoint

# Tree training runs one job per level, so overhead dominates tasks with fewer values than this.
_MIN_TASK_VALUES = 2_500_000
_MAX_TASK_VALUES = 32_000_000

# MLlib shuffles one histogram per node and task, which is only cheap while a sample fits in one or two tasks.
LARGEST_MLLIB_VALUES = 2 * _MIN_TASK_VALUES

# The node count of deep trees grows with the row count, even when few features are selected.
_MAX_MLLIB_ROWS = 40_000

# A small fold still spans every partition of its table. Cap the histograms per node from partitions beyond two.
_MAX_EXTRA_HISTOGRAMS = 100

# A binned value takes a quarter of the memory that MLlib needs for it.
_BINNED_FITS = 4


@dataclass(frozen=True)
class Sample:
    """The training examples for one fit, with their row count and a scaler fitted on their labels.

    ``sharers`` is the number of samples, including this one, that are fitted concurrently and share the cores.
    """

    rows: DataFrame
    n: int
    label: ColumnScaler
    sharers: int = field(default=1, kw_only=True)
    _binned: list[BinnedRows] = field(
        default_factory=list, init=False, compare=False, repr=False
    )
    _binning: Lock = field(default_factory=Lock, init=False, compare=False, repr=False)

    @classmethod
    def of(cls, rows: DataFrame) -> "Sample":
        return cls.each(rows, [F.lit(True)])[0]

    @classmethod
    def each(cls, rows: DataFrame, conditions: Sequence[Column]) -> list["Sample"]:
        """Return one sample per filter condition, computing all their statistics in a single pass."""
        labels = [F.when(condition, F.col(LABEL)) for condition in conditions]
        agg_exprs = map(
            F.struct,
            map(F.count_if, conditions),
            map(F.avg, labels),
            map(scale_of, labels),
        )
        stats = zip(conditions, rows.agg(*agg_exprs).first(), strict=True)
        samples = [
            cls(rows.where(condition), n, ColumnScaler(mean, scale))
            for condition, (n, mean, scale) in stats
        ]
        if not all(sample.n for sample in samples):
            raise ValueError("There are no rows to train on.")
        return samples

    @property
    def width(self) -> int:
        num_attrs = (
            self.rows.schema["features"].metadata.get("ml_attr", {}).get("num_attrs")
        )
        return num_attrs or len(self.rows.first().features)

    @property
    def is_large(self) -> bool:
        """Whether trees are trained on the ``binned`` rows instead of with MLlib."""
        num_features = self.width
        if self.n * num_features > LARGEST_MLLIB_VALUES or self.n > _MAX_MLLIB_ROWS:
            return True
        return (
            self.rows.rdd.getNumPartitions() - 2
        ) * num_features > _MAX_EXTRA_HISTOGRAMS

    @property
    def fits_at_once(self) -> int:
        """Maximum number of concurrent fits. Each caches its own copy of the sample, so large samples allow fewer."""
        num_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        num_features = self.width
        max_fits = MAX_CONCURRENT_JOBS
        capacity = num_cores * _MAX_TASK_VALUES
        if self.is_large:
            max_fits = min(
                max_fits,
                _BINNED_FITS
                * max(
                    1, num_cores // choose_task_count(self.n, num_features, num_cores)
                ),
            )
            capacity *= _BINNED_FITS
        return max(1, min(max_fits, capacity // (self.n * num_features)))

    @property
    def standardized(self) -> DataFrame:
        """The ``features`` and standardised ``label`` columns that MLlib expects."""
        return self.rows.select("features", self.label.apply(LABEL).alias("label"))

    def binned(self) -> BinnedRows:
        """Return the binned ``standardized`` rows, cached and shared by all fits until ``fitting`` exits."""
        with self._binning:
            if not self._binned:
                self._binned.append(self._bin())
            return self._binned[0]

    def release(self) -> None:
        while self._binned:
            self._binned.pop().blocks.unpersist()

    def _bin(self) -> BinnedRows:
        return BinnedRows.of(self.standardized, self.n, self.width, self.sharers)


@dataclass(frozen=True)
class BinnedSample(Sample):
    """A sample with pre-binned features. Trees use the indices in ``bins`` directly, at one byte per value."""

    bins: DataFrame
    by_row: bool = False

    @classmethod
    def stored(
        cls, daily_df: DataFrame, num_features: int, num_rows: int, scaler: ColumnScaler
    ) -> "BinnedSample":
        """Build a checkpointed sample from labelled daily rows whose ``features`` are arrays of bin indices."""
        binned_df = checkpoint(_repartition_examples(daily_df, num_features, num_rows))
        return cls(
            features_to_vector(binned_df, num_features), num_rows, scaler, binned_df
        )

    def _bin(self) -> BinnedRows:
        df = self.bins.select("features", self.label.apply(LABEL).alias("label"))
        return BinnedRows.of_bins(df, self.n, self.width, self.sharers, self.by_row)


@contextmanager
def fitting(*samples: Sample) -> Iterator[None]:
    """Unpersist the samples' cached binned rows when the context exits."""
    try:
        yield
    finally:
        for sample in samples:
            sample.release()


def assemble_features(rows: DataFrame, input_cols: Sequence[str]) -> DataFrame:
    """Replace the input columns, which must have no missing values, with a ``features`` vector."""
    other_cols = [name for name in rows.columns if name not in input_cols]
    return features_to_vector(
        rows.select(*other_cols, pack_columns(input_cols).alias("features")),
        len(input_cols),
    )


def features_to_vector(rows: DataFrame, num_features: int) -> DataFrame:
    """Convert the ``features`` array to a vector with size metadata, so MLlib does not have to infer the size.

    MLlib rejects empty vectors, so with no inputs the vector holds a single zero and the model learns the mean.
    """
    values = F.col("features") if num_features else F.array(F.lit(0.0))
    vector = array_to_vector(values).alias(
        "features", metadata={"ml_attr": {"num_attrs": max(num_features, 1)}}
    )
    return rows.select(*[name for name in rows.columns if name != "features"], vector)


def persist_examples(rows: DataFrame, num_features: int, num_rows: int) -> DataFrame:
    """Checkpoint labelled daily rows with a ``features`` array as training examples. ``num_rows`` may be an estimate.

    Rows are evenly partitioned and deterministically sorted, which makes seeded fits reproducible. It also lets
    boosting, which matches rows to residuals by position, recompute a lost partition safely. Arrays are converted
    to vectors before checkpointing, since converting them costs more than reading them.
    """
    return checkpoint(
        features_to_vector(
            _repartition_examples(rows, num_features, num_rows), num_features
        )
    )


def build_filled_examples(daily_df: DataFrame) -> DataFrame:
    """Build an example for every retained day, forward- and backward-filling missing inputs and labels."""
    input_cols = get_input_columns(require_label(daily_df))
    col_exprs = {
        LABEL: F.element_at(VALUES_COL, -1),
        VALUES_COL: F.slice(VALUES_COL, 1, len(input_cols)),
    }
    return _build_examples(
        build_filled_day_series(daily_df, [*input_cols, LABEL]).rows.withColumns(
            col_exprs
        ),
        daily_df,
    )


def forward_fill_labelled_days(daily_df: DataFrame) -> DataFrame:
    """Return the labelled days with their inputs in ``VALUES_COL``, forward-filled only to avoid look-ahead leakage."""
    series = build_day_series(
        require_label(daily_df), [LABEL], get_input_columns(daily_df)
    )
    return fill_array_gaps(series, backward=False).rows.where(F.col(LABEL).isNotNull())


def build_causal_examples(daily_df: DataFrame) -> DataFrame:
    return _build_examples(forward_fill_labelled_days(daily_df), daily_df)


def _repartition_examples(
    rows: DataFrame, num_features: int, num_rows: int
) -> DataFrame:
    num_values = max(num_rows * num_features, 1)
    parallelism = min(
        math.ceil(num_values / _MIN_TASK_VALUES),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    # Round up to full waves of tasks, since each tree level waits for its last task.
    num_partitions = parallelism * math.ceil(
        num_values / (parallelism * _MAX_TASK_VALUES)
    )
    return (
        rows.select(*DAY_ID_COLUMNS, LABEL, "features")
        .repartition(num_partitions, "row_id")
        .sortWithinPartitions("row_id")
    )


def _build_examples(filled_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    return persist_examples(
        filled_df.withColumnRenamed(VALUES_COL, "features"),
        len(get_input_columns(daily_df)),
        daily_df.count(),
    )
