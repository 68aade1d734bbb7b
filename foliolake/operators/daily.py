"""Aggregate snapshots to one closing row per position and day, the basis of all daily metrics.

The aggregation combines map-side. Downstream steps process at most one row per position and
calendar day, so per-position windows stay small regardless of skew in the snapshots.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from foliolake.functions.aggregates import last_non_null, nulls_last
from foliolake.operators.distribution import skew_safe_join

POSITION_KEY = ("account_id", "ticker")
ACCOUNT_DAY_KEY = ("account_id", "ingested_date")

# Intraday sort column available to the ``extra_aggs`` of ``aggregate_daily_positions``.
SNAPSHOT_ORDER = "snapshot_order"


def position_history_window() -> WindowSpec:
    """Return a window over each position's daily rows, oldest first."""
    return Window.partitionBy(*POSITION_KEY).orderBy("ingested_date")


def account_history_window() -> WindowSpec:
    """Return a per-account window ordered by date. Expects one row per account and day."""
    return Window.partitionBy("account_id").orderBy("ingested_date")


def drop_null_tickers(snapshots: DataFrame) -> DataFrame:
    """Drop rows with a null ticker. They remain in silver but are excluded from gold."""
    return snapshots.filter("ticker IS NOT NULL")


def aggregate_daily_positions(
    snapshots: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the last non-null value of each of ``columns`` per account, ticker and day.

    Columns are aggregated independently, so a field missing from the last snapshot falls back to an
    earlier one. Null timestamps sort last and ties resolve to the maximum value, so row order and
    duplicates do not affect the closing values.
    """
    return (
        drop_null_tickers(snapshots)
        .withColumn(SNAPSHOT_ORDER, nulls_last("ingested_timestamp"))
        .groupBy("ingested_date", *POSITION_KEY)
        .agg(
            *(last_non_null(name, SNAPSHOT_ORDER).alias(name) for name in columns),
            *extra_aggs
        )
    )


def get_last_day_snapshots(snapshots: DataFrame, *period_cols: Column) -> DataFrame:
    """Drop null tickers, then keep each account's last day, overall or per ``period_cols``."""
    positions = drop_null_tickers(snapshots)
    last_days = positions.groupBy("account_id", *period_cols).agg(
        F.max("ingested_date").alias("last_day")
    )
    last_days = last_days.select("account_id", col("last_day").alias("ingested_date"))
    return skew_safe_join(positions, last_days, ACCOUNT_DAY_KEY, "left_semi")


def get_closing_positions(
    snapshots: DataFrame, columns: Sequence[str], *period_cols: Column
) -> DataFrame:
    """Aggregate daily positions for only each account's last day, overall or per ``period_cols``."""
    return aggregate_daily_positions(
        get_last_day_snapshots(snapshots, *period_cols), columns
    )
