"""Date and time expressions. Dates are in UTC regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    dayofmonth,
    expr,
    floor,
    lit,
    lpad,
    month,
    pmod,
    sequence,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    weekday,
    when,
    year,
)

from foliolake.functions.columns import ColumnOrName, as_column

_SATURDAY = 5


def period_number(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Return the index, from the Unix epoch, of the fixed-length period containing a timestamp."""
    return floor(unix_seconds(timestamp) / duration.total_seconds())


def period_start(period_index: ColumnOrName, duration: timedelta) -> Column:
    """Return the start timestamp of the period at ``period_index``."""
    return timestamp_seconds(as_column(period_index) * int(duration.total_seconds()))


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, timedelta(days=1)).cast("int"))


def format_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS`` in UTC."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")


def stamp_text(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS.ffffff+00:00``, omitting a zero fraction."""
    micros = pmod(unix_micros(timestamp), lit(1_000_000))
    fraction = when(micros > 0, lpad(micros.cast("string"), 6, "0"))
    return concat(
        concat_ws(".", format_utc_timestamp(timestamp), fraction), lit("+00:00")
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def date_id(day: ColumnOrName) -> Column:
    """Encode a date as a yyyyMMdd integer, the join key between facts and the date dimension."""
    return (year(day) * 10_000 + month(day) * 100 + dayofmonth(day)).cast("bigint")


def is_weekend(day: ColumnOrName) -> Column:
    """Check whether a date is a Saturday or a Sunday."""
    return weekday(day) >= _SATURDAY


def date_sequence(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of dates from ``start`` through ``end``, or null for a reversed range."""
    start, end = as_column(start), as_column(end)
    return when(start <= end, sequence(start, end))
