"""Feature engineering: every input and calendar column, plus 28 indicators for each by default.

Indicators are computed before gaps are filled. A feature is named after its base column, or after its
base column and indicator, such as ``features_3_rsi_14``. With 133 inputs there are 4,698 features.

Rows are shuffled while they contain only their base columns, before the 29x expansion.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.statistics import correlation_from_sums
from tidemark.operators import batches
from tidemark.operators.blocks import join_with_hot_key_broadcast
from tidemark.operators.calendar import (
    CALENDAR_COLUMNS,
    TIME_COLUMNS,
    calendar_features,
    time_features,
)
from tidemark.operators.cleaning import (
    VALUES_COL,
    DAY_SPEC,
    LABEL,
    build_day_series,
    get_input_columns,
    require_label,
)
from tidemark.operators.expansion import LACKING, Expansion, Finish, map_expansions
from tidemark.operators.filling import fill_gaps
from tidemark.operators.matrix_indicators import DEFAULT_LOOKBACKS, LookBacks
from tidemark.operators.pair_sums import PAIR_SUMS_DDL, PairSums, merge_partial_sums
from tidemark.operators.quantile_sketch import POINTS, QuantileSketch, Summary
from tidemark.operators.reshaping import (
    POSITION_COL,
    name_at,
    names_to_array,
    pack_columns,
    unpack_array_sql,
)
from tidemark.operators.series import SeriesFrame, SeriesSpec, order_series
from tidemark.session import materialize

# A feature with a standard deviation below this is constant apart from floating-point noise.
STD_TOLERANCE = 1e-9

CALENDAR_BASE_COLUMNS = (*TIME_COLUMNS, *CALENDAR_COLUMNS)

_INTEGER_MEASURE_TYPES = {
    "direction": "int",
    "streak": "bigint",
    "up_days": "int",
    "down_days": "int",
}
_NUMPY_TYPES = {
    "double": np.float64,
    "tinyint": np.int8,
    "int": np.int32,
    "bigint": np.int64,
}
_IS_OUTPUT_COL = "_is_wanted"


@dataclass(frozen=True)
class Engineering:
    """Feature engineering settings.

    ``backward`` fills warm-up rows from later values and also fills the label. When disabled, leading gaps
    become 0, and unlabeled rows contribute to later features but are excluded from the output.
    """

    look_backs: LookBacks = DEFAULT_LOOKBACKS
    backward: bool = True


DEFAULT_FEATURE_CONFIG = Engineering()


@dataclass(frozen=True)
class TableDaySource:
    """A table of daily rows, with an optional ``history`` that supplies earlier rows for each series."""

    rows: DataFrame
    history: DataFrame | None = None

    @property
    def inputs(self) -> list[str]:
        return get_input_columns(self.rows)

    def series(self, input_cols: Sequence[str], width: int) -> SeriesFrame:
        """Build cleaned, ordered series with ``input_cols`` in ``VALUES_COL``, any label, and an output row flag."""
        label_cols = _get_label_columns(self.rows)
        if self.history is None:
            return build_day_series(
                self.rows, label_cols, input_cols, width
            ).with_columns({_IS_OUTPUT_COL: F.lit(True)})
        start_dates_df = self.rows.groupBy(*DAY_SPEC.keys).agg(
            F.min("dates").alias("_first_day")
        )
        history_df = (
            join_with_hot_key_broadcast(self.history, start_dates_df, DAY_SPEC.keys)
            .where("dates < _first_day")
            .drop("_first_day")
        )
        combined_df = history_df.unionByName(self.rows, allowMissingColumns=True)
        # History rows are not output, so many tasks would each write a small file, which compresses poorly.
        series = build_day_series(
            combined_df, label_cols, input_cols, width, few_tasks=True
        )
        return (
            series.join(start_dates_df)
            .with_columns({_IS_OUTPUT_COL: F.expr("dates >= _first_day")})
            .drop("_first_day")
        )


@dataclass(frozen=True)
class RaggedDaySource:
    """Deduplicated, dated rows whose input columns vary by series, aligned to the given ``inputs``.

    ``rows`` stores the values in ``VALUES_COL``, and ``columns`` maps each series' keys to its column ``names``.
    Features are 0 for any input that is missing from a series.
    """

    rows: DataFrame
    columns: DataFrame
    inputs: Sequence[str] = ()

    def own_series(self, width: int) -> SeriesFrame:
        """Build ordered series, each with its original ``VALUES_COL`` and column ``names``."""
        spec = SeriesSpec(tuple(self.columns.drop("names").columns), DAY_SPEC.order)
        return (
            order_series(self.rows, spec, width)
            .join(self.columns)
            .with_columns({_IS_OUTPUT_COL: F.lit(True)})
        )

    def series(self, input_cols: Sequence[str], width: int) -> SeriesFrame:
        """Build series like ``TableDaySource.series``, resolving column names once per series rather than per row."""
        positions = F.transform(
            names_to_array(input_cols),
            lambda name: F.array_position("names", name).cast("int") - 1,
        )
        indexed_series = RaggedDaySource(
            self.rows, self.columns.withColumn("names", positions)
        ).own_series(width)
        columns = {
            VALUES_COL: f"transform(names, at -> coalesce(get({VALUES_COL}, at), double('nan')))",
            LACKING: "array_compact(transform(names, (at, position) -> if(at < 0, position, NULL)))",
        }
        return indexed_series.with_sql(columns).drop("names")


type Days = DataFrame | TableDaySource | RaggedDaySource


def build_feature_catalog(
    input_cols: Sequence[str], config: Engineering = DEFAULT_FEATURE_CONFIG
) -> dict[str, tuple[str, str]]:
    """Map feature names to (base column, measure) in column order: base columns, then each indicator family."""
    base_cols = (*input_cols, *CALENDAR_BASE_COLUMNS)
    families = config.look_backs.families
    pairs = [
        (base, measure)
        for family in families
        for base in base_cols
        for measure in family
    ]
    return {_feature_name(*pair): pair for pair in pairs}


def feature_table(
    days: Days,
    config: Engineering = DEFAULT_FEATURE_CONFIG,
    base_cols: set[str] | None = None,
) -> DataFrame:
    """Return one row per output day and base column ``feature``, with its measures and any label, free of gaps.

    All input and calendar columns are expanded unless ``base_cols`` selects a subset.
    """
    return _Bases.of(days, config, base_cols).table()


def build_per_series_feature_table(
    days: RaggedDaySource, config: Engineering = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """Build a ``feature_table`` from the calendar columns and each series' own input columns."""
    (max_inputs,) = days.columns.agg(F.zeroifnull(F.max(F.size("names")))).first()
    series = days.own_series(
        (max_inputs + len(CALENDAR_BASE_COLUMNS)) * len(config.look_backs.measures)
    )
    return _Bases.packing(series, config, [], CALENDAR_BASE_COLUMNS).table()


def build_feature_vectors(
    days: Days,
    feature_names: Sequence[str],
    config: Engineering = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Return one row per output day, with any label and the requested features in the ``features`` array.

    Only the base columns required by these features are expanded.
    """
    return _build_vectors(days, feature_names, config)


def build_binned_feature_vectors(
    days: Days,
    bin_edges: Mapping[str, Sequence[float]],
    config: Engineering = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Build feature vectors of one-byte bin indices, each the number of ``bin_edges`` that the value exceeds.

    Trees split only between bins, so the indices suffice at one eighth of the size. A value equal to the lowest
    edge counts as exceeding it, which separates rare values on either side of a dominant value.
    """
    edge_matrix = np.array(list(bin_edges.values()), dtype=np.float64)
    edge_matrix[:, 0] = np.nextafter(edge_matrix[:, 0], -np.inf)
    return _build_vectors(days, list(bin_edges), config, edge_matrix)


def build_feature_columns(
    days: Days,
    feature_names: Sequence[str],
    config: Engineering = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Return the output of ``build_feature_vectors`` unpacked into one column per feature."""
    vectors_df = build_feature_vectors(days, feature_names, config)
    return vectors_df.selectExpr(
        *vectors_df.drop("features").columns,
        *unpack_array_sql("features", feature_names),
    )


def compute_feature_statistics(
    days: Days, config: Engineering = DEFAULT_FEATURE_CONFIG, bins: int | None = None
) -> DataFrame:
    """Compute the ``mean`` and population ``std`` of each feature and the label, and their ``r``, over ``n`` output days.

    If ``bins`` is set, the same pass builds quantile sketches of all values to find equal-frequency bin ``edges``.
    """
    require_label(_as_day_source(days).rows)
    std, label_std = (F.sqrt(F.col(f"squares_{side}") / F.col("n")) for side in "ab")
    r = correlation_from_sums(F.col("products"), F.col("squares_a"), F.col("squares_b"))
    bases = _Bases.of(days, config)
    columns = {
        "feature": name_at(
            [
                _feature_name(base, measure)
                for base in bases.names
                for measure in bases.measures
            ]
        ),
        "n": F.col("n"),
        "mean": F.col("mean_a"),
        "std": std,
        "label_mean": F.col("mean_b"),
        "label_std": label_std,
        "r": F.when(F.least(std, label_std) >= STD_TOLERANCE, r),
    }
    if not bins:
        return (
            merge_partial_sums(bases.partial_sums(sketched=False), [POSITION_COL])
            .withColumns(columns)
            .select(*columns)
        )
    partial_sums_df = materialize(bases.partial_sums(sketched=True))
    sums_df = merge_partial_sums(partial_sums_df, [POSITION_COL]).join(
        _compute_bin_edges(partial_sums_df, bins), POSITION_COL
    )
    return sums_df.withColumns(columns).select(*columns, "edges")


@dataclass(frozen=True)
class _Bases:
    """Ordered series with base columns packed into one array, expandable to a table, vectors or partial sums.

    The array holds any series-specific columns (listed in the ``names`` column) first, then the shared ones.
    """

    series: SeriesFrame
    names: list[str]
    engineering: Engineering

    @classmethod
    def of(
        cls, days: Days, config: Engineering, only: set[str] | None = None
    ) -> "_Bases":
        input_cols = [
            name for name in _as_day_source(days).inputs if only is None or name in only
        ]
        calendar_cols = [
            name for name in CALENDAR_BASE_COLUMNS if only is None or name in only
        ]
        series = _as_day_source(days).series(
            input_cols,
            len(input_cols + calendar_cols) * len(config.look_backs.measures),
        )
        return cls.packing(series, config, input_cols, calendar_cols)

    @classmethod
    def packing(
        cls,
        series: SeriesFrame,
        config: Engineering,
        input_cols: Sequence[str],
        calendar_cols: Sequence[str],
    ) -> "_Bases":
        passthrough_cols = [
            name
            for name in (_IS_OUTPUT_COL, LABEL, LACKING, "names")
            if name in series.whole.columns
        ]
        if LABEL in passthrough_cols and config.backward:
            series = fill_gaps(series, [LABEL])
        elif LABEL in passthrough_cols:
            series = series.with_sql(
                {_IS_OUTPUT_COL: f"{_IS_OUTPUT_COL} AND {LABEL} IS NOT NULL"}
            )
        if calendar_cols:
            series = calendar_features(time_features(series))
            series = series.select(
                F.concat(VALUES_COL, pack_columns(calendar_cols)).alias(VALUES_COL),
                *passthrough_cols,
            )
        return cls(series, [*input_cols, *calendar_cols], config)

    @property
    def measures(self) -> tuple[str, ...]:
        return self.engineering.look_backs.measures

    @property
    def ids(self) -> list[str]:
        return ["row_id", *self.series.keys, "dates"]

    def table(self) -> DataFrame:
        """Return the features in long format, with one row per day and base column.

        Rows are clustered by base column, then by series. Values repeat far more often within a base column
        than within a day, so this order compresses better in a columnar file.
        """
        label_cols = _get_label_columns(self.series.whole)
        shared_names = self.names
        passthrough_cols = [*self.ids, *label_cols]
        measure_types = dict.fromkeys(self.measures, "double") | _INTEGER_MEASURE_TYPES

        def to_long_format(expansions: Iterable[Expansion]) -> Iterator[pa.Table]:
            for expansion, output_index, output_rows in _iter_output_days(expansions):
                base_names = pa.array(
                    [
                        *(
                            output_rows["names"][0].as_py()
                            if "names" in output_rows.column_names
                            else ()
                        ),
                        *shared_names,
                    ]
                )
                for positions, matrices in expansion.parts():
                    tiled_rows = output_rows.select(passthrough_cols).take(
                        np.tile(np.arange(len(output_rows)), len(positions))
                    )
                    columns = {name: tiled_rows[name] for name in passthrough_cols}
                    columns["feature"] = base_names.take(
                        np.repeat(positions, len(output_rows))
                    )
                    for name, sql_type in measure_types.items():
                        columns[name] = (
                            matrices[name][output_index]
                            .astype(_NUMPY_TYPES[sql_type], copy=False)
                            .T.ravel()
                        )
                    yield pa.table(columns)

        new_columns_ddl = ", ".join(
            ["feature string", *map(" ".join, measure_types.items())]
        )
        long_df = self._map(
            lambda expansions: batches.cluster_by_key(
                to_long_format(expansions), "feature"
            ),
            passthrough_cols,
            new_columns_ddl,
        )
        return long_df.select(*self.ids, "feature", *label_cols, *measure_types)

    def vectors(
        self, selected_features: list[tuple[str, str]], bin_edges: np.ndarray | None
    ) -> DataFrame:
        """Return one row per day with the selected features in one array, binned if ``bin_edges`` is given."""
        passthrough_cols = [*self.ids, *_get_label_columns(self.series.whole)]
        if not selected_features:
            return self.series.rows.where(_IS_OUTPUT_COL).select(
                *passthrough_cols, pack_columns([]).alias("features")
            )
        base_indices = np.array(
            [self.names.index(base) for base, _ in selected_features]
        )
        measure_names = self.measures
        measure_indices = np.array(
            [self.measures.index(measure) for _, measure in selected_features]
        )
        element_type = "double" if bin_edges is None else "tinyint"

        def to_vectors(expansions: Iterable[Expansion]) -> Iterator[pa.Table]:
            for expansion, output_index, output_rows in _iter_output_days(expansions):
                features = np.empty(
                    (len(base_indices), len(output_rows)), _NUMPY_TYPES[element_type]
                )
                for positions, matrices in expansion.parts():
                    in_chunk = np.isin(base_indices, positions)
                    for measure_index in np.unique(measure_indices[in_chunk]):
                        feature_indices = np.flatnonzero(
                            in_chunk & (measure_indices == measure_index)
                        )
                        values = matrices[measure_names[measure_index]][output_index].T[
                            base_indices[feature_indices] - positions[0]
                        ]
                        features[feature_indices] = (
                            values
                            if bin_edges is None
                            else _assign_bins(values, bin_edges[feature_indices])
                        )
                yield output_rows.select(passthrough_cols).append_column(
                    "features", batches.from_matrix(features.T)
                )

        return self._map(
            to_vectors, passthrough_cols, f"features array<{element_type}>"
        )

    def partial_sums(self, sketched: bool) -> DataFrame:
        """Compute per-task pair sums of each feature (a) and the label (b), plus sketch ``points`` if ``sketched``."""
        measures = self.measures
        num_features = len(self.names) * len(self.measures)

        def aggregate_partition(expansions: Iterable[Expansion]) -> Iterator[pa.Table]:
            running_sums = PairSums()
            sketch = QuantileSketch()
            for expansion, output_index, output_rows in _iter_output_days(expansions):
                labels, chunk_sums, chunk_values = (
                    batches.to_vector(output_rows[LABEL]),
                    [],
                    [],
                )
                for _, matrices in expansion.parts():
                    chunk_sums.append(
                        np.stack(
                            [
                                PairSums.against(matrices[name][output_index], labels)
                                for name in measures
                            ],
                            -1,
                        )
                    )
                    if sketched:
                        chunk_values.append(
                            np.stack(
                                [matrices[name][output_index].T for name in measures],
                                axis=1,
                            )
                        )
                running_sums = running_sums.merge(
                    PairSums(*np.hstack(chunk_sums).reshape(-1, num_features))
                )
                if sketched:
                    sketch.add(np.concatenate(chunk_values).reshape(num_features, -1))
            if np.any(running_sums.n):
                points = batches.from_matrix(
                    sketch.summary().points if sketched else np.empty((num_features, 0))
                )
                yield pa.table(
                    {
                        POSITION_COL: np.arange(num_features, dtype=np.int32),
                        "points": points,
                    }
                    | running_sums._asdict()
                )

        return self._map(
            aggregate_partition,
            [],
            f"{POSITION_COL} int, points array<double>, {PAIR_SUMS_DDL}",
        )

    def _map(
        self, output_fn: Finish, passthrough_cols: list[str], new_columns_ddl: str
    ) -> DataFrame:
        schema = batches.build_output_schema(
            self.series.whole, passthrough_cols, new_columns_ddl
        )
        return map_expansions(
            self.series,
            self.engineering.look_backs,
            self.engineering.backward,
            output_fn,
            schema,
        )


def _as_day_source(days: Days) -> TableDaySource | RaggedDaySource:
    return TableDaySource(days) if isinstance(days, DataFrame) else days


def _get_label_columns(df: DataFrame) -> list[str]:
    return [LABEL] if LABEL in df.columns else []


def _iter_output_days(
    expansions: Iterable[Expansion],
) -> Iterator[tuple[Expansion, np.ndarray | slice, pa.Table]]:
    """Yield ``(expansion, output_index, output_rows)`` for each expansion that has output rows."""
    for expansion in expansions:
        output_index = np.flatnonzero(expansion.days[_IS_OUTPUT_COL])
        if len(output_index) == len(expansion.days) > 0:
            yield expansion, slice(None), expansion.days
        elif len(output_index):
            yield expansion, output_index, expansion.days.take(output_index)


def _build_vectors(
    days: Days,
    feature_names: Sequence[str],
    config: Engineering,
    bin_edges: np.ndarray | None = None,
) -> DataFrame:
    catalog = build_feature_catalog(_as_day_source(days).inputs, config)
    if unknown_features := [name for name in feature_names if name not in catalog]:
        raise ValueError(
            f"These features cannot be built from the given columns: {unknown_features}"
        )
    selected_features = [catalog[name] for name in feature_names]
    return _Bases.of(days, config, {base for base, _ in selected_features}).vectors(
        selected_features, bin_edges
    )


def _compute_bin_edges(partial_sums_df: DataFrame, bins: int) -> DataFrame:
    """Merge each feature's per-task quantile sketches sequentially and extract its bin edges."""

    def merge_sketches(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for group in batches.groups(record_batches, [POSITION_COL]):
            sketch = QuantileSketch()
            for batch in group:
                for row_count, points in zip(
                    batch["n"].to_pylist(),
                    batches.to_matrix(batch["points"]),
                    strict=True,
                ):
                    sketch.merge(Summary(row_count, points[None]))
            bin_edges = sketch.summary().points[:, np.arange(1, bins) * POINTS // bins]
            yield batches.prepend_group_keys(
                batch, [POSITION_COL], {"edges": batches.from_matrix(bin_edges)}
            )

    sorted_df = partial_sums_df.repartition(POSITION_COL).sortWithinPartitions(
        POSITION_COL, "n", "points"
    )
    return sorted_df.mapInArrow(
        lambda record_batches: batches.rebatch(merge_sketches(record_batches)),
        f"{POSITION_COL} int, edges array<double>",
    )


def _assign_bins(values: np.ndarray, bin_edges: np.ndarray) -> np.ndarray:
    return (values > bin_edges.T[:, :, None]).sum(axis=0, dtype=np.int8)


def _feature_name(base: str, measure: str) -> str:
    return base if measure == "x" else f"{base}_{measure}"
