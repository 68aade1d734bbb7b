"""Safe casts from strings to typed values. Invalid input becomes null and never fails a job.

Spark's casts alone are too permissive: they parse ``12d`` as 12, ``NaN`` as a number and ``2024``
as a timestamp. Each input is therefore validated against a regex before it is cast.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, overlay, substring, when

from foliolake.functions.columns import ColumnOrName, as_column

_DECIMAL = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIME = rf"{_HOUR_MINUTE}:[0-5]\d(?:\.\d+)?"
_ISO_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def finite_or_null(number: Column) -> Column:
    """Return ``number`` if it is finite, otherwise null."""
    return when(F.abs(number) < math.inf, number)


def to_double(text: ColumnOrName) -> Column:
    """Parse a finite decimal number with an optional sign, exponent and surrounding spaces."""
    text = as_column(text)
    return when(
        _matches(text, f" *{_DECIMAL} *"), finite_or_null(text.try_cast("double"))
    )


def to_date(text: ColumnOrName) -> Column:
    """Parse a valid date in strict ``YYYY-MM-DD`` format."""
    text = as_column(text)
    return when(_matches(text, _DATE), text.try_cast("date"))


def to_timestamp(text: ColumnOrName) -> Column:
    """Parse a valid ISO 8601 date and time separated by ``T`` or a space.

    Seconds are optional, and a time without an offset is interpreted as UTC.
    """
    text = as_column(text)
    second_pattern = f"{_DATE}[T ]{_TIME}"
    minute_pattern = f"{_DATE}[T ]{_HOUR_MINUTE}"
    return (
        when(_matches(text, second_pattern + _ISO_OFFSET), text)
        .when(_matches(text, second_pattern), concat(text, lit("Z")))
        .when(
            _matches(text, minute_pattern + _ISO_OFFSET),
            overlay(text, lit(":00"), 17, 0),
        )
        .when(_matches(text, minute_pattern), concat(text, lit(":00Z")))
        .try_cast("timestamp")
    )


def coerce(text: ColumnOrName, data_type: str) -> Column:
    """Convert ``text`` to ``data_type``: string, double, date or timestamp."""
    parsers = {
        "string": as_column,
        "double": to_double,
        "date": to_date,
        "timestamp": to_timestamp,
    }
    return parsers[data_type](text)


def is_rfc3339(text: ColumnOrName) -> Column:
    """Check for an RFC 3339 timestamp: a valid date, ``T``, a time, and ``Z`` or an offset."""
    text = as_column(text)
    is_well_formed = _matches(text, f"{_DATE}T{_TIME}(?:Z|[+-]{_HOUR_MINUTE})")
    return is_well_formed & to_date(substring(text, 1, 10)).isNotNull()


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
