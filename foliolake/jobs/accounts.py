"""Backfills and incremental loads with a separate date range per account."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_sub, lit

from foliolake.days import ONE_DAY, DayRange, get_date_range
from foliolake.jobs.gold import merge_facts
from foliolake.operators import account_windows
from foliolake.operators.account_windows import GOLD
from foliolake.sources.lake import Lake
from foliolake.sources.scratch import materialize


def process_backfill_requests(
    lake: Lake,
    snapshots: DataFrame,
    requests: DataFrame,
    mapping: DataFrame,
    today: date,
) -> None:
    """Process all gold backfill requests in one pass without advancing any watermarks.

    Where requests overlap, the latest takes precedence. Only the requested dates of the requested
    accounts are replaced; other accounts keep their facts for those dates.
    """
    available_range = get_date_range(snapshots)
    if available_range:
        backfill_ranges = account_windows.get_backfill_ranges(requests, GOLD)
        facts = account_windows.build_backfill_facts(
            snapshots, backfill_ranges, available_range
        )
        merge_facts(lake, facts, mapping, today)


def catch_up(
    lake: Lake, snapshots: DataFrame, mapping: DataFrame, today: date
) -> DataFrame:
    """Load gold for each account from its watermark through today, then advance the watermarks.

    Returns the per-account progress from ``advance_watermarks``.
    """
    watermarks = lake.account_watermarks.read()
    watermark_range = get_date_range(
        watermarks.filter(col("stage") == GOLD), "last_processed_date"
    )
    start_date = (
        min(watermark_range.start, today - ONE_DAY)
        if watermark_range
        else today - ONE_DAY
    )
    snapshots = snapshots.filter(DayRange(start_date, today).covers())

    facts = account_windows.build_catch_up_facts(snapshots, watermarks, today)
    merge_facts(
        lake, facts.withColumn("request_id", lit(None).cast("bigint")), mapping, today
    )
    daily_counts = account_windows.count_rows_per_day(snapshots)
    return advance_watermarks(
        lake,
        account_windows.compute_load_progress(daily_counts, watermarks, GOLD, today),
    )


def advance_watermarks(lake: Lake, progress: DataFrame) -> DataFrame:
    """Set the watermark to the day before ``end_date`` for accounts whose load found rows.

    No watermark is updated or created for the other accounts. Returns ``progress`` with the
    resulting stored watermark in ``watermark_after``.
    """
    progress = materialize(progress)
    new_watermarks = progress.filter("rows_found > 0").select(
        "account_id", "stage", date_sub("end_date", 1).alias("last_processed_date")
    )
    upsert_watermarks(lake, new_watermarks)
    stored_watermarks = lake.account_watermarks.read().select(
        "account_id", "stage", col("last_processed_date").alias("watermark_after")
    )
    return progress.join(stored_watermarks, ["account_id", "stage"], "left")


def upsert_watermarks(lake: Lake, watermarks: DataFrame) -> None:
    """Upsert watermarks, at most one per account and stage."""
    lake.account_watermarks.merge(watermarks, ["account_id", "stage"])
