"""Power spectra and dominant cycles of detrended series."""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import to_flag, total
from tidemark.operators import batches
from tidemark.operators.dependence import with_linear_trend
from tidemark.operators.reshaping import name_at
from tidemark.operators.series import SeriesFrame

ROWS_PER_YEAR = 365
BUSINESS_DAYS_PER_YEAR = 261

# Power at or below this threshold is floating-point noise from a constant or linear series.
NOISE_POWER_THRESHOLD = 1e-12

# Frequencies of the named cycles, in cycles per year.
NAMED_CYCLES = {
    "annual": 1,
    "semiannual": 2,
    "quarterly": 4,
    "bimonthly": 6,
    "monthly": 12,
    "biweekly": 26,
    "weekly": 52,
    "semiweekly": 104,
}

# Maps (series length, lane index, lane values) to new lane values. A lane is one row or column of the FFT matrix.
FftStep = Callable[[int, int, np.ndarray], np.ndarray]


def periodogram(
    series: SeriesFrame, value_col: str = "x", rows_per_year: float = ROWS_PER_YEAR
) -> DataFrame:
    """Compute ``frequency`` and one-sided ``power`` for bins ``k`` up to n / 2 of each gap-free series of ``n`` rows.

    No taper or padding is applied, so the powers of a series sum to its mean squared residual after detrending.
    """
    keys = series.keys
    detrended = with_linear_trend(series, value_col).select(
        "t", "n", F.coalesce("residual", F.lit(0.0)).alias("_e")
    )

    def compute_energies(tables: Iterator[pa.Table]) -> Iterator[pa.Table]:
        for table in tables:
            energy = np.abs(np.fft.rfft(batches.to_vector(table["_e"]))) ** 2
            k = np.arange(len(energy))
            yield batches.prepend_group_keys(
                table,
                keys,
                {"n": np.full_like(k, len(table)), "k": k, "_energy": energy},
            )

    energy_df = detrended.select("_e").map_whole(
        compute_energies, series.key_schema("n bigint, k bigint, _energy double")
    )
    if series.blocks is not None:
        energy_df = energy_df.unionByName(
            _compute_energies_distributed(detrended.split, keys)
        )
    n, k = F.col("n"), F.col("k")
    one_sided_factor = F.when((k == 0) | (2 * k == n), 1).otherwise(2)
    power = F.col("_energy") / n / n * one_sided_factor
    return energy_df.select(
        *keys,
        "n",
        "k",
        (k * rows_per_year / n).alias("frequency"),
        power.alias("power")
    )


def find_strongest_cycles(
    spectrum_df: DataFrame, keys: list[str], top_n: int
) -> DataFrame:
    """Return the ``top_n`` periodogram rows by power for each series, ranked in ``peak_rank``."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("power"), "k"))
    candidates_df = spectrum_df.where(
        (F.col("k") > 0) & (F.col("power") > NOISE_POWER_THRESHOLD)
    )
    return candidates_df.withColumn("peak_rank", rank).where(
        F.col("peak_rank") <= top_n
    )


def sum_power_by_named_cycle(spectrum_df: DataFrame, keys: list[str]) -> DataFrame:
    """Sum ``power`` per series and named ``cycle``, assigning each frequency to the nearest cycle on a log scale.

    ``variance_share`` is the cycle's fraction of the series' total power, or null for a constant or linear series.
    """
    above_cutoff_flags = [
        to_flag(F.col("frequency") > math.sqrt(low * high))
        for low, high in pairwise(NAMED_CYCLES.values())
    ]
    bands = spectrum_df.where("k > 0").groupBy(
        *keys, name_at(list(NAMED_CYCLES), total(above_cutoff_flags)).alias("cycle")
    )
    variance = F.sum("power").over(Window.partitionBy(*keys))
    band_power_df = bands.agg(
        F.count("*").alias("n_frequencies"), F.sum("power").alias("power")
    )
    return band_power_df.withColumn(
        "variance_share",
        F.when(variance > NOISE_POWER_THRESHOLD, F.try_divide("power", variance)),
    )


def _compute_energies_distributed(df: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the exact squared DFT magnitudes of series that are too large for one task.

    Bluestein's algorithm expresses a DFT of any length as a convolution with a chirp. Reshaped into a
    square matrix, the convolution needs only column and row FFTs (Bailey's four-step algorithm), so
    after each of the three shuffles a group holds about sqrt(n) values.
    """
    cells_df = df.withColumn("_side", F.ceil(F.sqrt(F.expr("n + n div 2")))).selectExpr(
        *keys,
        "n",
        "_side",
        "t % _side AS _lane",
        "t div _side AS _place",
        "array(_e, 0) AS _values"
    )
    for fft_step in (_fft_column, _convolve_row, _inverse_fft_column):
        cells_df = _apply_and_transpose(cells_df, keys, fft_step)
    energy_expr = "_values[0] * _values[0] + _values[1] * _values[1] AS _energy"
    return cells_df.selectExpr(
        *keys, "n", "_lane * _side + _place AS k", energy_expr
    ).where("2 * k <= n")


def _apply_and_transpose(
    cells_df: DataFrame, keys: list[str], fft_step: FftStep
) -> DataFrame:
    """Apply an FFT step to each lane (row or column) of a complex matrix, then transpose it for the next step."""
    matrix_keys = [*keys, "n", "_side"]

    def transform_lane(table: pa.Table) -> pa.Table:
        n, dim, lane_idx = (table[name][0].as_py() for name in ("n", "_side", "_lane"))
        input_values = batches.to_matrix(table["_values"]).view(np.complex128)
        values = np.zeros((dim, input_values.shape[1]), dtype=np.complex128)
        values[table["_place"].to_numpy()] = input_values
        result = batches.from_matrix(
            np.ascontiguousarray(fft_step(n, lane_idx, values)).view(np.float64)
        )
        transposed_indices = {"_lane": np.arange(dim), "_place": np.full(dim, lane_idx)}
        return batches.prepend_group_keys(
            table, matrix_keys, transposed_indices | {"_values": result}
        )

    schema = batches.build_output_schema(
        cells_df, matrix_keys, "_lane bigint, _place bigint, _values array<double>"
    )
    return cells_df.groupBy(*matrix_keys, "_lane").applyInArrow(transform_lane, schema)


def _fft_column(n: int, column: int, values: np.ndarray) -> np.ndarray:
    dim = len(values)
    t = np.arange(dim) * dim + column
    signal_and_chirp = [
        values[:, 0] * _chirp(t, n).conj(),
        _chirp(np.where(2 * t <= n, t, dim * dim - t), n),
    ]
    return np.fft.fft(np.column_stack(signal_and_chirp), axis=0) * _twiddle_factors(
        column, dim
    )


def _convolve_row(_: int, row: int, values: np.ndarray) -> np.ndarray:
    product = np.fft.fft(values, axis=0).prod(axis=1, keepdims=True)
    return np.fft.ifft(product, axis=0) * _twiddle_factors(row, len(values)).conj()


def _inverse_fft_column(_: int, __: int, values: np.ndarray) -> np.ndarray:
    return np.fft.ifft(values, axis=0)


def _chirp(t: np.ndarray, n: int) -> np.ndarray:
    # The square can overflow 64 bits, so use Python integers to keep the modulo exact.
    return np.exp(1j * np.pi * (t.astype(object) ** 2 % (2 * n)).astype(np.float64) / n)


def _twiddle_factors(lane_idx: int, dim: int) -> np.ndarray:
    return np.exp(-2j * np.pi * lane_idx * np.arange(dim)[:, None] / dim**2)
