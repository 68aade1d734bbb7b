"""Deduplicate silver snapshots to prevent double counting in aggregates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import dense_rank, expr, lead, row_number, struct, when

from foliolake.operators.distribution import estimate_sort_partitions
from foliolake.schemas import SNAPSHOT_SCHEMA

_DEDUP_KEY = ("ingested_date", "account_id", "ticker", "ingested_timestamp")


def distinct_snapshots(snapshots: DataFrame) -> DataFrame:
    """Deduplicate to one row per position and snapshot, adding ``copies`` and ``variants`` counts.

    The input row with the fewest nulls is kept intact. Ties resolve to the greatest row, comparing
    columns in schema order. A row with a null ticker or timestamp has an incomplete key, so only
    its exact duplicates are removed.

    Rows are shuffled once, range-partitioned by the deduplication key, which splits a skewed day or
    account. The output is sorted by day and account and can be written without another shuffle.
    """
    df = snapshots.select(*SNAPSHOT_SCHEMA)
    value_cols = [name for name in SNAPSHOT_SCHEMA if name not in _DEDUP_KEY]
    non_null_count = expr(" + ".join(f"int({name} IS NOT NULL)" for name in value_cols))
    has_incomplete_key = expr("ticker IS NULL OR ingested_timestamp IS NULL")
    dedup_window = Window.partitionBy(*_DEDUP_KEY, "anonymous_row").orderBy(
        "filled", *value_cols
    )
    return (
        df.repartitionByRange(estimate_sort_partitions(df), *_DEDUP_KEY)
        .withColumns(
            {
                "anonymous_row": when(has_incomplete_key, struct(*value_cols)),
                "filled": non_null_count,
            }
        )
        .select(
            *SNAPSHOT_SCHEMA,
            row_number().over(dedup_window).cast("bigint").alias("copies"),
            dense_rank().over(dedup_window).cast("bigint").alias("variants"),
            lead("filled").over(dedup_window).isNull().alias("is_best"),
        )
        .filter("is_best")
        .drop("is_best")
    )
