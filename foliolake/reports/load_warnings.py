"""Warnings for data issues that a silver load would silently ignore.

Every function returns rows matching ``LOAD_WARNING_SCHEMA``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    size,
    split,
    when,
)

from foliolake.functions.dates import date_sequence
from foliolake.functions.json_text import get_variant_field
from foliolake.functions.paths import (
    DATE_PARTITION_PATTERN,
    POSITIONS,
    extract_date_from_path,
)
from foliolake.operators.daily import ACCOUNT_DAY_KEY
from foliolake.operators.distribution import skew_safe_join
from foliolake.operators.lines import is_blank, records
from foliolake.schemas import LOAD_WARNING_SCHEMA, NUMERIC_FIELDS


def find_days_without_data(lines: DataFrame, silver: DataFrame) -> DataFrame:
    """Find days within each account's bronze date range that have no ``silver`` rows."""
    date_range = date_sequence(F.min("ingested_date"), F.max("ingested_date"))
    days = lines.groupBy("account_id").agg(date_range.alias("days"))
    days = days.select("account_id", explode("days").alias("ingested_date"))
    missing_days = days.join(
        silver.select(*ACCOUNT_DAY_KEY).distinct(), list(ACCOUNT_DAY_KEY), "left_anti"
    )
    return _build_warnings(missing_days, lit("no_data"), lit(""), lit(0))


def find_missing_fields(lines: DataFrame, silver: DataFrame) -> DataFrame:
    """Find numeric fields that are absent from every record for an account and day.

    This can happen when the broker renames a field. An explicit null does not count as absent. To
    distinguish the two, ``lines`` are re-parsed only for days with an all-null ``silver`` column.
    """
    min_non_null_count = least(*map(count, NUMERIC_FIELDS)).alias("fewest_values")
    candidate_days = (
        silver.groupBy(*ACCOUNT_DAY_KEY)
        .agg(min_non_null_count)
        .filter("fewest_values = 0")
    )
    missing_paths = (
        when(count(get_variant_field("record", path)) == 0, path)
        for path in NUMERIC_FIELDS.values()
    )
    missing_fields = (
        records(skew_safe_join(lines, candidate_days, ACCOUNT_DAY_KEY, "left_semi"))
        .groupBy(*ACCOUNT_DAY_KEY)
        .agg(
            count("*").alias("lines"),
            array_compact(array(*missing_paths)).alias("paths"),
        )
        .withColumn("path", explode("paths"))
    )
    return _build_warnings(
        missing_fields, lit("absent_field"), col("path"), col("lines")
    )


def misplaced_files(files: DataFrame) -> DataFrame:
    """Flag each file as nested under a date partition or outside any, counting non-blank lines."""
    partition_date = extract_date_from_path(
        "file_path", rf"\A{POSITIONS}/{DATE_PARTITION_PATTERN}/[^/]*/"
    )
    warning_type = when(isnull("ingested_date"), "stray_file").otherwise("nested_file")
    line_count = size(F.filter(split("body", "\n"), lambda line: ~is_blank(line)))
    return _build_warnings(
        files.withColumn("ingested_date", partition_date),
        warning_type,
        col("file_path"),
        line_count,
    )


def _build_warnings(
    df: DataFrame, warning_type: Column, subject: Column, line_count: Column
) -> DataFrame:
    return df.select(
        *ACCOUNT_DAY_KEY, warning_type, subject, line_count.cast("bigint")
    ).toDF(*LOAD_WARNING_SCHEMA)
