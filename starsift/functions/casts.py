"""Strict casts from strings to numbers, dates and timestamps. Invalid input yields null, not errors.

Spark's built-in casts accept values that the file formats do not allow ("NaN", "1d", "2024-1"), so
each cast is guarded by an exact format check.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[ T]\d\d:\d\d:\d\d"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def is_decimal(text: Column) -> Column:
    """Check for ASCII digits with an optional sign, decimal point and exponent; never null."""
    return text.rlike(_DECIMAL_PATTERN).eqNullSafe(True)


def decimal_number(text: Column) -> Column:
    """Parse a decimal string as a finite double."""
    number = text.try_cast("double")
    return F.when(is_decimal(text) & (F.abs(number) < float("inf")), number)


def whole_number(text: Column) -> Column:
    """Parse a decimal string as an integer, truncating toward zero."""
    return F.when(is_decimal(text), text.try_cast("double").try_cast("int"))


def rating_or_zero(stars: Column) -> Column:
    """Return the star rating, or 0 if it is null."""
    return F.coalesce(stars, F.lit(0))


def iso_date(text: Column) -> Column:
    """Parse a YYYY-MM-DD string as a date."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def iso_time(text: Column) -> Column:
    """Parse YYYY-MM-DD HH:MM:SS (space or T separator, optional Z or offset), defaulting to UTC."""
    text_with_zone = F.when(
        text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}\z"), F.concat(text, F.lit("Z"))
    ).when(
        text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}{_UTC_OFFSET_PATTERN}\z"), text
    )
    return text_with_zone.try_cast("timestamp")
