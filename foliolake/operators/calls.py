"""Deduplication of the ingestion log into calls, keyed by run and dataset."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

CALL_KEY = ("run_id", "dataset")

# The error alarm sums errors over periods of this length and fires above this threshold.
ALARM_PERIOD = timedelta(seconds=300)
ALARM_THRESHOLD = 0


def deduplicate_calls(log: DataFrame, *columns: str) -> DataFrame:
    """Return one row per call with ``columns`` and ``errors``, treating null errors as 0.

    Rows for the same call are exact duplicates, so ``distinct`` over the selected columns is
    sufficient and allows map-side partial aggregation.
    """
    return log.select(
        *CALL_KEY, *columns, coalesce("errors", lit(0)).alias("errors")
    ).distinct()


def failed_calls(log: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct calls with at least one error."""
    return deduplicate_calls(log.filter("errors > 0"), *columns)
