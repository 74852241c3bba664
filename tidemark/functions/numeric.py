"""Missing-value handling, safe arithmetic and numeric string parsing.

Spark orders NaN above every number and treats it as equal to itself, so NaN and infinite values are
converted to null on input, leaving null as the only missing-value representation downstream.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, as_column(value))


def finite_or_null_sql(name: str, otherwise: str = "NULL") -> str:
    """Return ``finite_or_null`` as a SQL expression string, which is much faster to build for hundreds of columns."""
    value_sql = f"double({quoted(name)})"
    return f"if(abs({value_sql}) < double('inf'), {value_sql}, {otherwise})"


def round_to_decimals(value: Column, decimals: int) -> Column:
    """Round to ``decimals`` places using floating-point arithmetic, normalizing -0.0 to 0.0."""
    return F.rint(value * 10.0**decimals) / 10.0**decimals + 0.0


def to_flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def total(terms: list[Column]) -> Column:
    """Return the row-wise sum of the terms, or null if any term is null."""
    return sum(terms[1:], terms[0])


def matches_fully(text: Column, pattern: str) -> Column:
    """Return whether the entire string, including line breaks, matches the regex pattern."""
    return text.rlike(rf"(?s)\A(?:{pattern})\z")


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number with optional sign and exponent as a double, returning null for any other string."""
    return F.when(matches_fully(text, DECIMAL_PATTERN), text.try_cast("double"))
