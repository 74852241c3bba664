"""Statistical aggregates that handle constant columns exactly.

Merging partial aggregates can give a constant column a tiny nonzero variance, and dividing by it
produces numerical noise. Detecting constant columns by comparing min and max avoids this.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.numeric import as_column


def has_variation(value: Column | str) -> Column:
    """Return whether the group has at least two distinct values, or null if it has no non-null values."""
    return F.min(value) < F.max(value)


def scale_of(value: Column | str) -> Column:
    """Return the divisor for standardisation: the population standard deviation, or 1 for a constant column."""
    return F.when(has_variation(value), F.stddev_pop(value)).otherwise(1.0)


def _has_pairwise_variation(value: Column | str, other: Column | str) -> Column:
    return has_variation(F.when(as_column(other).isNotNull(), as_column(value)))


def correlation_from_sums(
    sum_products: Column, sum_squares_a: Column, sum_squares_b: Column
) -> Column:
    """Compute Pearson's r from centred sums, clamped to [-1, 1]; null if either variable has zero variance."""
    r = F.try_divide(sum_products, F.sqrt(sum_squares_a) * F.sqrt(sum_squares_b))
    return F.when(F.abs(r) > 1, F.signum(r)).otherwise(r)


def correlation(a: Column | str, b: Column | str) -> Column:
    """Compute Pearson's r over rows where both columns are non-null; null unless both vary on those rows."""
    r = correlation_from_sums(F.regr_sxy(a, b), F.regr_syy(a, b), F.regr_sxx(a, b))
    return F.when(_has_pairwise_variation(a, b) & _has_pairwise_variation(b, a), r)


def slope(y: Column | str, x: Column | str) -> Column:
    """Compute the least-squares slope over rows where both columns are non-null; null unless ``x`` varies on them."""
    return F.when(
        _has_pairwise_variation(x, y),
        F.when(_has_pairwise_variation(y, x), F.regr_slope(y, x)).otherwise(0.0),
    )


def intercept(y: Column | str, x: Column | str) -> Column:
    """Compute the least-squares intercept corresponding to ``slope``."""
    return F.regr_avgy(y, x) - slope(y, x) * F.regr_avgx(y, x)


def mean_squared_error(actual: Column | str, predicted: Column | str) -> Column:
    error = as_column(actual) - as_column(predicted)
    return F.avg(error * error)
