"""Time series dependence: linear trend, lag regression, autocorrelation and cross-correlation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import statistics
from tidemark.functions.numeric import total
from tidemark.operators.blocks import join_with_hot_key_broadcast
from tidemark.operators.cleaning import VALUES_COL
from tidemark.operators.reshaping import POSITION_COL, melt, name_at
from tidemark.operators.series import SeriesFrame

MAX_LAG = 6
Z_SCORE_95 = 1.96


def with_linear_trend(series: SeriesFrame, value_col: str = "x") -> SeriesFrame:
    """Add the zero-based row number ``t``, the series length ``n`` and a least-squares fit on ``t``.

    The fit adds ``slope``, ``intercept``, ``trend`` and ``residual``, all null with fewer than two values.
    """
    trend = F.col("intercept") + F.col("slope") * F.col("t")
    return (
        series.numbered("t")
        .with_totals(
            n=F.count("*"),
            slope=F.regr_slope(value_col, "t"),
            intercept=F.regr_intercept(value_col, "t"),
        )
        .with_columns({"trend": trend, "residual": F.col(value_col) - trend})
    )


def build_lagged_pairs(
    series: SeriesFrame, value_col: str = "x", max_lag: int = MAX_LAG
) -> DataFrame:
    """Pair each value ``y`` with the value ``x`` from ``lag`` rows earlier, for lags 1 to ``max_lag``."""
    id_cols = [*series.keys, *series.spec.order]
    lagged_values = F.array(
        *[F.lag(value_col, lag).over(series.window) for lag in range(1, max_lag + 1)]
    )
    lagged_df = (
        series.reaching(value_col, max_lag)
        .with_columns({"_earlier": lagged_values})
        .rows
    )
    pairs_df = lagged_df.select(
        *id_cols,
        F.col(value_col).alias("y"),
        F.posexplode("_earlier").alias("lag", "x"),
    )
    return pairs_df.withColumn("lag", F.col("lag") + 1)


def standardize_pairs(pairs_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert ``x`` and ``y`` from ``build_lagged_pairs`` to sample z-scores per series and lag; null if constant."""
    group_keys = [*keys, "lag"]
    moments_df = pairs_df.groupBy(*group_keys).agg(
        *[F.avg(name).alias(f"_mean_{name}") for name in "xy"],
        *[
            F.when(statistics.has_variation(name), F.stddev(name)).alias(f"_std_{name}")
            for name in "xy"
        ],
    )
    z_scores = {name: F.expr(f"({name} - _mean_{name}) / _std_{name}") for name in "xy"}
    return (
        join_with_hot_key_broadcast(pairs_df, moments_df, group_keys)
        .withColumns(z_scores)
        .select(*pairs_df.columns)
    )


def fit_lag_regression(
    series: SeriesFrame, value_col: str = "x", max_lag: int = 3
) -> DataFrame:
    """Fit a least-squares regression of the value on its lagged value, per series and ``lag``."""
    return (
        build_lagged_pairs(series, value_col, max_lag)
        .groupBy(*series.keys, "lag")
        .agg(
            F.regr_count("y", "x").alias("n_pairs"),
            statistics.slope("y", "x").alias("slope"),
            statistics.intercept("y", "x").alias("intercept"),
        )
    )


def autocorrelation(
    series: SeriesFrame, value_col: str = "x", max_lag: int = MAX_LAG
) -> DataFrame:
    """Compute Pearson's ``r`` per series and ``lag`` over complete pairs, centering each side on its own mean."""
    return _correlate_pairs(
        build_lagged_pairs(series, value_col, max_lag), [*series.keys, "lag"]
    )


def compute_cross_correlation(
    series: SeriesFrame,
    input_cols: Sequence[str],
    target_col: str,
    max_lag: int = MAX_LAG,
) -> DataFrame:
    """Compute the correlation ``r`` between the target and each lagged input, per series, ``feature`` and ``lag``.

    Inputs are read from ``VALUES_COL``. Leading the single target gives the same pairs as lagging every input.
    """
    lead_values = F.array(
        *[F.lead(target_col, lag).over(series.window) for lag in range(1, max_lag + 1)]
    )
    leads_df = (
        series.reaching(target_col, ahead=max_lag)
        .with_columns({"_later": lead_values})
        .rows
    )
    melted_df = melt(leads_df, [*series.keys, "_later"], input_cols, VALUES_COL)
    pairs_df = melted_df.selectExpr(
        *series.keys,
        POSITION_COL,
        "nanvl(x, NULL) AS x",
        "posexplode(_later) AS (lag, y)",
    )
    return _correlate_pairs(pairs_df, [*series.keys, POSITION_COL, "lag"]).select(
        *series.keys,
        name_at(input_cols).alias("feature"),
        (F.col("lag") + 1).alias("lag"),
        "n_pairs",
        "r",
    )


def partial_autocorrelation(
    series: SeriesFrame, value_col: str = "x", max_lag: int = MAX_LAG
) -> DataFrame:
    """Compute the Yule-Walker ``pacf`` and its 95% confidence ``band`` per gap-free series and ``lag`` from 0.

    ``pacf`` is null if the series is constant or has fewer than ``2 * max_lag`` rows.
    """
    x, mean = F.col(value_col), F.col("_mean")
    series = series.with_totals(_mean=F.avg(x)).reaching(value_col, max_lag)
    products = {
        f"_c{k}": (x - mean) * (F.lag(x, k).over(series.window) - mean)
        for k in range(max_lag + 1)
    }
    sums_df = (
        series.with_columns(products)
        .rows.groupBy(*series.keys)
        .agg(
            F.count("*").alias("n"),
            statistics.has_variation(x).alias("_varies"),
            *[F.sum(name).alias(name) for name in products],
        )
    )
    pacf_by_lag = F.posexplode(
        F.array(F.lit(1.0), *[f"_pacf{k}" for k in range(1, max_lag + 1)])
    ).alias("lag", "_pacf")
    return (
        _durbin_levinson(sums_df, max_lag)
        .select(*series.keys, "n", "_varies", pacf_by_lag)
        .select(
            *series.keys,
            "lag",
            "n",
            F.when(
                F.col("_varies") & (F.col("n") >= 2 * max_lag), F.col("_pacf")
            ).alias("pacf"),
            (Z_SCORE_95 / F.sqrt("n")).alias("band"),
        )
    )


def _correlate_pairs(pairs_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    r = statistics.correlation("y", "x")
    return pairs_df.groupBy(*keys).agg(
        F.regr_count("y", "x").alias("n_pairs"), r.alias("r")
    )


def _durbin_levinson(sums_df: DataFrame, max_lag: int) -> DataFrame:
    """Run the Durbin-Levinson recursion, adding the last coefficient of each AR(k) model as ``_pacf<k>``."""
    sums_df = sums_df.withColumn("_error", F.col("_c0"))
    for k in range(1, max_lag + 1):
        residual_cov = total(
            [F.col(f"_c{k}"), *[F.expr(f"-_phi{j} * _c{k - j}") for j in range(1, k)]]
        )
        updates = {
            f"_phi{j}": F.expr(f"_phi{j} - _pacf{k} * _phi{k - j}") for j in range(1, k)
        }
        updates |= {
            f"_phi{k}": F.col(f"_pacf{k}"),
            "_error": F.expr(f"_error * (1 - _pacf{k} * _pacf{k})"),
        }
        sums_df = sums_df.withColumn(
            f"_pacf{k}", F.try_divide(residual_cov, "_error")
        ).withColumns(updates)
    return sums_df
