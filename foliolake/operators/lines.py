"""Split landed files into numbered lines and parse them into schemaless records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import btrim, col, lit, ltrim, substr, when

from foliolake.functions.columns import prevent_inlining
from foliolake.functions.json_text import is_object, parse_json_variant
from foliolake.functions.paths import DEAD_LETTER_PREFIX, POSITIONS, folder_day
from foliolake.operators.distribution import (
    broadcast_if_small,
    skew_safe_join,
    repartition_if_small,
)
from foliolake.sources.bronze import split_lines

_WHITESPACE = " \t\r"


def trim_whitespace(line: Column) -> Column:
    """Strip leading and trailing spaces, tabs and carriage returns."""
    return btrim(line, lit(_WHITESPACE))


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces, tabs and carriage returns."""
    return ltrim(line, lit(_WHITESPACE)) == ""


def is_record(line: Column) -> Column:
    """Return whether a line is exactly one JSON object."""
    return is_object(line)


def filter_dataset_files(files: DataFrame, dataset: str) -> DataFrame:
    """Return a dataset's files in valid date folders, with the folder date as ``ingested_date``."""
    return files.withColumns(
        {"dataset": lit(dataset), "ingested_date": folder_day("file_path", dataset)}
    ).filter(
        col("file_path").startswith(f"{dataset}/") & col("ingested_date").isNotNull()
    )


def extract_dataset_lines(files: DataFrame, dataset: str) -> DataFrame:
    """Split a dataset's files into lines in the bronze schema."""
    return split_lines(filter_dataset_files(files, dataset))


def extract_position_lines(files: DataFrame) -> DataFrame:
    """Split position files into lines, repartitioning if needed for parallel parsing."""
    return repartition_if_small(extract_dataset_lines(files, POSITIONS))


def flag_record_lines(files: DataFrame, rejected_lines: DataFrame) -> DataFrame:
    """Split ``files`` into lines and add ``is_record``, reparsing only files with rejected lines.

    ``rejected_lines`` must include every non-blank line that is not a valid record.
    """
    corrupt_files = rejected_lines.select(
        "file_id", lit(True).alias("is_damaged")
    ).distinct()
    lines = split_lines(
        skew_safe_join(files, broadcast_if_small(corrupt_files), ["file_id"], "left")
    )
    line = col("line")
    record_flag = when(col("is_damaged"), is_record(line)).otherwise(~is_blank(line))
    return lines.withColumn("is_record", record_flag).drop("is_damaged")


def stray_files(files: DataFrame) -> DataFrame:
    """Return files under ``positions/`` that are not directly inside a valid date folder."""
    is_position_file = col("file_path").startswith(f"{POSITIONS}/")
    return files.filter(is_position_file & folder_day("file_path", POSITIONS).isNull())


def filter_dead_letter_files(files: DataFrame) -> DataFrame:
    """Return dead-letter files with ``file_path`` restored to the original target path."""
    path = col("file_path")
    target_path = substr(path, lit(len(DEAD_LETTER_PREFIX) + 1))
    return files.filter(path.startswith(DEAD_LETTER_PREFIX)).withColumn(
        "file_path", target_path
    )


def records(lines: DataFrame) -> DataFrame:
    """Keep lines that are exactly one JSON object and parse them into the ``record`` variant."""
    return (
        lines.filter(trim_whitespace(col("line")).startswith("{"))
        .withColumn("record", prevent_inlining(parse_json_variant("line")))
        .filter("record IS NOT NULL")
    )
