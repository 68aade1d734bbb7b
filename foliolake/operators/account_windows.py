"""Per-account load windows, computed as DataFrames to avoid a separate run for each account."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    date_add,
    date_sub,
    exists,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
)

from foliolake.days import DayRange
from foliolake.functions.aggregates import total
from foliolake.functions.dates import date_sequence, utc_day
from foliolake.operators.daily import ACCOUNT_DAY_KEY
from foliolake.operators.distribution import skew_safe_join
from foliolake.operators.facts import (
    build_daily_bars,
    with_measures,
    with_previous_close,
)

SILVER = "silver"
GOLD = "gold"


def get_backfill_ranges(requests: DataFrame, stage: str) -> DataFrame:
    """Return a stage's backfill requests that have a non-empty date range.

    Requests with a null ``start_date`` are dropped. A null ``end_date`` defaults to the request date.
    """
    return (
        requests.filter(col("stage") == stage)
        .withColumn("end_date", coalesce("end_date", utc_day("requested_at")))
        .filter("start_date <= end_date")
    )


def filter_ranges_with_data(ranges: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Keep the ranges that contain at least one snapshot row for their account."""
    snapshot_days = snapshots.groupBy("account_id").agg(
        collect_set("ingested_date").alias("days")
    )
    has_data = exists(
        "days", lambda day: day.between(col("start_date"), col("end_date"))
    )
    return (
        skew_safe_join(ranges, snapshot_days, ["account_id"])
        .filter(has_data)
        .drop("days")
    )


def explode_ranges_to_days(ranges: DataFrame, available_range: DayRange) -> DataFrame:
    """Explode each range into one row per day, as ``ingested_date``.

    Ranges are clipped to ``available_range`` first, so very wide ranges add no extra work.
    """
    days = date_sequence(
        greatest("start_date", lit(available_range.start)),
        least("end_date", lit(available_range.end)),
    )
    return ranges.withColumn("ingested_date", explode(days))


def get_latest_requests(ranges: DataFrame, available_range: DayRange) -> DataFrame:
    """Return the latest request's ID and start date (``window_start``) per account and covered day."""
    request = struct(
        "requested_at", "request_id", col("start_date").alias("window_start")
    )
    return (
        explode_ranges_to_days(ranges, available_range)
        .groupBy(*ACCOUNT_DAY_KEY)
        .agg(F.max(request).alias("winner"))
        .select(*ACCOUNT_DAY_KEY, "winner.request_id", "winner.window_start")
    )


def build_backfill_facts(
    snapshots: DataFrame, ranges: DataFrame, available_range: DayRange
) -> DataFrame:
    """Build facts for all backfill requests in one pass, equivalent to applying them in order."""
    account_bounds = ranges.groupBy("account_id").agg(
        date_sub(F.min("start_date"), 1).alias("first_day"),
        F.max("end_date").alias("last_day"),
    )
    snapshots_in_range = skew_safe_join(
        snapshots, account_bounds, ["account_id"]
    ).filter("ingested_date BETWEEN first_day AND last_day")
    bars = with_previous_close(build_daily_bars(snapshots_in_range))
    requested_bars = skew_safe_join(
        bars, get_latest_requests(ranges, available_range), ACCOUNT_DAY_KEY
    )
    return with_measures(requested_bars, col("window_start"))


def with_window_start(
    df: DataFrame, watermarks: DataFrame, stage: str, today: date | None
) -> DataFrame:
    """Add each account's ``watermark`` and ``window_start``, the first day to load.

    The window starts the day after the watermark, but no later than today, which is always
    reloaded. An account without a watermark starts today.
    """
    stage_watermarks = watermarks.filter(col("stage") == stage).select(
        "account_id", col("last_processed_date").alias("watermark")
    )
    start = least(date_add("watermark", 1), lit(today).cast("date"))
    return skew_safe_join(df, stage_watermarks, ["account_id"], "left").withColumn(
        "window_start", start
    )


def build_catch_up_facts(
    snapshots: DataFrame, watermarks: DataFrame, today: date
) -> DataFrame:
    """Build each account's facts incrementally, from its gold watermark through today."""
    snapshots_in_range = with_window_start(snapshots, watermarks, GOLD, today).filter(
        col("ingested_date").between(date_sub("window_start", 1), lit(today))
    )
    facts = with_measures(with_previous_close(build_daily_bars(snapshots_in_range)))
    return with_window_start(facts, watermarks, GOLD, today).filter(
        "ingested_date >= window_start"
    )


def count_rows_per_day(df: DataFrame) -> DataFrame:
    """Return the ``count`` of a stage's input rows per account and day."""
    return df.groupBy(*ACCOUNT_DAY_KEY).count()


def compute_load_progress(
    daily_counts: DataFrame, watermarks: DataFrame, stage: str, today: date | None
) -> DataFrame:
    """Return the load window and its row count for each account with daily counts or a watermark.

    ``daily_counts`` is the output of ``count_rows_per_day``.
    """
    watermarked_accounts = watermarks.filter(col("stage") == stage).select("account_id")
    accounts = daily_counts.unionByName(watermarked_accounts, allowMissingColumns=True)
    end = lit(today).cast("date")
    in_window = col("ingested_date").between(col("window_start"), end)
    return (
        with_window_start(accounts, watermarks, stage, today)
        .groupBy("account_id", "watermark", "window_start")
        .agg(total(when(in_window, col("count"))).alias("rows_found"))
        .select(
            "account_id",
            lit(stage).alias("stage"),
            col("watermark").alias("watermark_before"),
            col("window_start").alias("start_date"),
            end.alias("end_date"),
            "rows_found",
        )
    )
