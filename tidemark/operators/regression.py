"""Small linear models fitted per key in parallel, for any number of rows per key."""

from collections.abc import Callable, Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.numeric import quoted
from tidemark.functions.statistics import scale_of
from tidemark.operators import batches
from tidemark.operators.reshaping import pack_columns
from tidemark.operators.scaling import ColumnScaler

# L2 regularisation strength for the blend weights.
RIDGE_ALPHA = 0.896002688408722

# A regressor is collinear if projecting out the earlier regressors leaves at most this fraction of its norm.
_COLLINEARITY_TOLERANCE = 1e-10


def fit_least_squares(
    df: DataFrame, keys: Sequence[str], regressors: Sequence[str], target: str
) -> DataFrame:
    """Fit an array of least-squares ``coefficients`` per key. A regressor collinear with earlier ones gets 0.

    Each task reduces its rows for a key to the R factor of a QR decomposition, and only these factors are
    shuffled. Unlike the normal equations, this does not square the problem's condition number.
    """
    keys, n_cols = list(keys), len(regressors) + 1

    def reduce_with_qr(
        sorted_df: DataFrame, finalize: Callable[[np.ndarray], np.ndarray]
    ) -> DataFrame:
        def reduce_groups(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
            for group in batches.groups(batch_iter, keys):
                r_factor = np.zeros((n_cols, n_cols))
                for batch in group:
                    stacked = np.vstack(
                        [
                            r_factor,
                            batches.to_matrix(batch["_values"]).reshape(-1, n_cols),
                        ]
                    )
                    r_factor = np.linalg.qr(stacked, mode="r")
                yield batches.prepend_group_keys(
                    batch, keys, {"_values": [finalize(r_factor)]}
                )

        schema = batches.build_output_schema(df, keys, "_values array<double>")
        return sorted_df.mapInArrow(
            lambda batch_iter: batches.rebatch(reduce_groups(batch_iter)), schema
        )

    labelled_df = df.where(F.col(target).isNotNull()).select(
        *keys, pack_columns([*regressors, target]).alias("_values")
    )
    r_factors_df = reduce_with_qr(labelled_df.sortWithinPartitions(*keys), np.ravel)
    coefficients_df = reduce_with_qr(
        r_factors_df.repartition(*keys).sortWithinPartitions(*keys), _solve_triangular
    )
    return coefficients_df.withColumnRenamed("_values", "coefficients")


def predict_linear(
    regressors: Sequence[str], coefficients_col: str = "coefficients"
) -> Column:
    """Return the dot product of the regressors and a coefficient array, or null if the array is null."""
    return F.expr(
        " + ".join(
            f"{quoted(name)} * {coefficients_col}[{index}]"
            for index, name in enumerate(regressors)
        )
    )


def fit_ridge_blend(
    df: DataFrame,
    keys: Sequence[str],
    forecasts: Sequence[str],
    target: str,
    alpha: float = RIDGE_ALPHA,
    scaler: ColumnScaler | None = None,
) -> DataFrame:
    """Fit an array of ridge ``weights`` per key to blend a few forecasts, without an intercept.

    The forecasts must have no missing values. Both the target and the forecasts are standardised by the
    target's ``mean`` and ``scale`` over the ``n`` rows, unless ``scaler`` is given.
    """
    columns = [quoted(name) for name in (*forecasts, target)]
    n_forecasts = len(forecasts)
    pairs = list(combinations_with_replacement(range(n_forecasts + 1), 2))
    mean, stddev = (
        (F.lit(scaler.mean), F.lit(scaler.scale))
        if scaler
        else (F.avg(target), scale_of(target))
    )
    moments_df = df.groupBy(*keys).agg(
        F.count("*").alias("n"),
        mean.alias("mean"),
        stddev.alias("scale"),
        *[(F.avg(name) - mean).alias(f"_bias_{i}") for i, name in enumerate(columns)],
        *[
            F.expr(f"covar_pop({columns[i]}, {columns[j]}) AS _cov_{i}_{j}")
            for i, j in pairs
        ],
    )

    def build_entry_sql(i: int, j: int) -> str:
        gram_entry = f"n * (_cov_{min(i, j)}_{max(i, j)} + _bias_{i} * _bias_{j}) / scale / scale"
        return f"{gram_entry} + {alpha!r}D" if i == j else gram_entry

    matrix_indices = [
        (i, j) for i in range(n_forecasts) for j in range(n_forecasts + 1)
    ]
    system_df = moments_df.withColumns(
        {f"_a_{i}_{j}": F.expr(build_entry_sql(i, j)) for i, j in matrix_indices}
    )
    # Gauss-Jordan elimination. The L2 penalty keeps the system positive definite, so no pivot is zero.
    for pivot in range(n_forecasts):
        pivot_row = {
            j: f"try_divide(_a_{pivot}_{j}, _a_{pivot}_{pivot})"
            for j in range(pivot + 1, n_forecasts + 1)
        }
        system_df = system_df.withColumns(
            {
                f"_a_{i}_{j}": F.expr(
                    pivot_row[j]
                    if i == pivot
                    else f"_a_{i}_{j} - _a_{i}_{pivot} * {pivot_row[j]}"
                )
                for i, j in matrix_indices
                if j > pivot
            }
        )
    weights = F.array(*[f"_a_{i}_{n_forecasts}" for i in range(n_forecasts)])
    return system_df.select(*keys, "n", "mean", "scale", weights.alias("weights"))


def _solve_triangular(triangle: np.ndarray) -> np.ndarray:
    design, target = triangle[:, :-1], triangle[:, -1]
    norms = np.linalg.norm(design, axis=0)
    active_indices = np.arange(len(norms))
    while True:
        q_factor, r_factor = np.linalg.qr(design[:, active_indices])
        collinear_indices = np.flatnonzero(
            np.abs(np.diag(r_factor)) <= _COLLINEARITY_TOLERANCE * norms[active_indices]
        )
        if not len(collinear_indices):
            break
        active_indices = np.delete(active_indices, collinear_indices[0])
    coefficients = np.zeros(len(norms))
    coefficients[active_indices] = np.linalg.solve(r_factor, q_factor.T @ target)
    return coefficients
