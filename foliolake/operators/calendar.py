"""The calendar dimension."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_format,
    dayofmonth,
    explode,
    lit,
    month,
    quarter,
    weekday,
    year,
)

from foliolake.days import DayRange
from foliolake.functions.dates import date_id, date_sequence, is_weekend
from foliolake.schemas import DIM_DATE_SCHEMA


def build_date_spine(ranges: DataFrame) -> DataFrame:
    """Return each distinct ``full_date`` in the inclusive ``start_date`` to ``end_date`` ranges.

    Only the longest range per start date is exploded, so the output of the explode is bounded by
    the date span rather than the number of ranges.
    """
    longest_ranges = ranges.groupBy("start_date").agg(
        F.max("end_date").alias("end_date")
    )
    days = explode(date_sequence("start_date", "end_date"))
    return longest_ranges.select(days.alias("full_date")).distinct()


def build_date_range(spark: SparkSession, date_range: DayRange) -> DataFrame:
    """Return one ``full_date`` row per day in ``date_range``."""
    days = explode(date_sequence(lit(date_range.start), lit(date_range.end)))
    return spark.range(1, numPartitions=1).select(days.alias("full_date"))


def calendar_columns(date_column: str) -> dict[str, Column]:
    """Derive the dimension's columns from ``date_column``, with English names and Monday as day 0."""
    return {
        "date_id": date_id(date_column),
        "full_date": col(date_column),
        "year": year(date_column),
        "month": month(date_column),
        "month_name": date_format(date_column, "MMMM"),
        "day": dayofmonth(date_column),
        "day_of_week": weekday(date_column),
        "day_name": date_format(date_column, "EEEE"),
        "quarter": quarter(date_column),
        "is_weekend": is_weekend(date_column),
    }


def build_calendar_rows(date_spine: DataFrame) -> DataFrame:
    """Build a calendar dimension row for each ``full_date``."""
    return date_spine.withColumns(calendar_columns("full_date")).select(
        *DIM_DATE_SCHEMA
    )
