"""Calendar arithmetic. Business days are Monday to Friday, including holidays."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.numeric import matches_fully, round_to_decimals

DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Weekday of the Unix epoch: 1970-01-01 was a Thursday (Monday = 0).
_EPOCH_WEEKDAY = 3


def parse_date(text: Column) -> Column:
    """Parse a valid yyyy-MM-dd date, returning null for any other string."""
    return F.when(matches_fully(text, DATE_PATTERN), text.try_cast("date"))


def is_business_day(date_col: Column | str) -> Column:
    return F.weekday(date_col) < 5


def business_day_number(date_col: Column | str) -> Column:
    """Return a sequential business day number. Weekends map to the preceding Friday."""
    week = F.floor((F.unix_date(date_col) + _EPOCH_WEEKDAY) / 7)
    return (week * 5 + F.least(F.weekday(date_col), F.lit(4))).cast("int")


def business_day_from_number(day_number: Column) -> Column:
    """Convert a ``business_day_number`` back to its date."""
    return F.date_from_unix_date(
        (F.floor(day_number / 5) * 7 + F.pmod(day_number, 5) - _EPOCH_WEEKDAY).cast(
            "int"
        )
    )


def cyclical_encoding(name: str, value: Column, period: float) -> dict[str, Column]:
    """Encode a periodic value as ``{name}_sin`` and ``{name}_cos`` columns.

    Rounding to 12 decimals makes true zeros exactly 0, so floating-point noise does not distort derived returns.
    """
    angle = value * (2 * math.pi) / period
    return {
        f"{name}_sin": round_to_decimals(F.sin(angle), 12),
        f"{name}_cos": round_to_decimals(F.cos(angle), 12),
    }


def yearly_harmonics(date_col: Column | str, order: int) -> dict[str, Column]:
    """Return Fourier terms ``sin_k`` and ``cos_k`` of the elapsed fraction of the year, for k from 1 to ``order``."""
    days_in_year = F.dayofyear(F.make_date(F.year(date_col), F.lit(12), F.lit(31)))
    year_fraction = (F.dayofyear(date_col) - 1) / days_in_year
    terms = {}
    for k in range(1, order + 1):
        angle = year_fraction * (2 * math.pi * k)
        terms |= {f"sin_{k}": F.sin(angle), f"cos_{k}": F.cos(angle)}
    return terms
