"""Expressions for building bronze file paths and extracting their partition dates."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    replace,
    substring,
    translate,
)

from foliolake.functions.coercion import to_date
from foliolake.functions.columns import ColumnOrName
from foliolake.functions.dates import format_utc_timestamp

POSITIONS = "positions"
ACCOUNT = "account"
# The datasets that collectors write as files.
COLLECTED_DATASETS = (POSITIONS, ACCOUNT)
DEAD_LETTER_PREFIX = "dead-letters/"

# Matches both date partition formats: 2024/03/28 and ingested_date=2024-03-28.
DATE_PARTITION_PATTERN = r"(\d{4}/\d\d/\d\d|ingested_date=\d{4}-\d\d-\d\d)"


def extract_date_from_path(path: ColumnOrName, pattern: str) -> Column:
    """Parse the date captured by ``DATE_PARTITION_PATTERN`` within ``pattern``; null if invalid."""
    partition_dir = regexp_extract(path, pattern, 1)
    return to_date(replace(substring(partition_dir, -10, 10), lit("/"), lit("-")))


def folder_day(path: ColumnOrName, dataset: str) -> Column:
    """Return the date of a ``dataset/<date partition>/name`` path, or null for any other path."""
    return extract_date_from_path(
        path, rf"\A{re.escape(dataset)}/{DATE_PARTITION_PATTERN}/[^/]+\z"
    )


def object_key(
    prefix: ColumnOrName, dataset: ColumnOrName, fetched_at: ColumnOrName
) -> Column:
    """Build a snapshot's key, ``{prefix}YYYY/MM/DD/{dataset}_YYYYMMDDTHHMMSS.json``, in UTC."""
    utc_timestamp = format_utc_timestamp(fetched_at)
    partition_dir = translate(substring(utc_timestamp, 1, 10), "-", "/")
    file_timestamp = translate(utc_timestamp, " -:", "T")
    return concat(
        prefix, partition_dir, lit("/"), dataset, lit("_"), file_timestamp, lit(".json")
    )
