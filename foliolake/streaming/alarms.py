"""Detect error alarms and outages in the streaming ingestion log."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag
from pyspark.sql.streaming import StreamingQuery

from foliolake.functions.dates import period_number, period_start, seconds_between
from foliolake.operators.calls import (
    ALARM_PERIOD,
    ALARM_THRESHOLD,
    CALL_KEY,
    deduplicate_calls,
    failed_calls,
)
from foliolake.operators.distribution import broadcast_if_small, skew_safe_join
from foliolake.sources.lake import Lake
from foliolake.sources.tables import PartitionedTable
from foliolake.streaming.changes import ChangeTable
from foliolake.streaming.runner import Runner

# Longer than the overnight gap between one day's last scheduled run and the next day's first.
OUTAGE_GAP = timedelta(hours=18)

ALARM_SCHEMA = {
    "account_id": "bigint",
    "window_start": "timestamp",
    "window_end": "timestamp",
    "calls": "bigint",
    "errors": "bigint",
    "first_error_at": "timestamp",
}
OUTAGE_SCHEMA = {
    "account_id": "bigint",
    "started_at": "timestamp",
    "last_failed_at": "timestamp",
    "failed_calls": "bigint",
    "errors": "bigint",
}
_CALL_SCHEMA = {
    "run_id": "bigint",
    "dataset": "string",
    "account_id": "bigint",
    "ts": "timestamp",
    "errors": "bigint",
}


def get_alarm_table(lake: Lake) -> PartitionedTable:
    """Return the alarm table, with one row per account and window above the error threshold."""
    return lake.event_table("error_alarms", ALARM_SCHEMA, "window_start")


def get_outage_table(lake: Lake) -> ChangeTable:
    """Return the outage table, with one row per account and outage, including ongoing outages."""
    return ChangeTable(
        lake.account_table("outages", OUTAGE_SCHEMA), ["account_id", "started_at"]
    )


def start_error_alarms(lake: Lake, log: DataFrame, runner: Runner) -> StreamingQuery:
    """Start a streaming query that updates the alarm table from the ingestion log.

    Deduplicated calls are stored in daily partitions. Each micro-batch recomputes the affected
    windows from them, so late or duplicate rows produce the same alarms as on-time rows.
    """
    calls_table = lake.event_table(
        "state/calls", _CALL_SCHEMA | {"period": "bigint"}, "ts"
    )
    period = period_number("ts", ALARM_PERIOD).alias("period")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        calls_df = deduplicate_calls(batch_df, "account_id", "ts").select("*", period)
        bounds = calls_table.insert_missing(calls_df, ["period", *CALL_KEY])
        keys_df = batch_df.select("account_id", period).distinct()
        counts_df = (
            skew_safe_join(
                calls_table.read_within(bounds), keys_df, keys_df.columns, "left_semi"
            )
            .groupBy("account_id", "period")
            .agg(
                period_start("period", ALARM_PERIOD).alias("window_start"),
                period_start(col("period") + 1, ALARM_PERIOD).alias("window_end"),
                count("*").alias("calls"),
                F.sum("errors").alias("errors"),
                expr("min(ts) FILTER (WHERE errors > 0) AS first_error_at"),
            )
            .filter("first_error_at IS NOT NULL")
        )
        exceeds_threshold = col("errors") > ALARM_THRESHOLD
        get_alarm_table(lake).merge(
            counts_df, ["account_id", "window_start"], keep=exceeds_threshold
        )

    return runner.start(log, process_batch)


def start_outages(
    lake: Lake, log: DataFrame, runner: Runner, gap: timedelta = OUTAGE_GAP
) -> StreamingQuery:
    """Start a streaming query that updates the outage table from the ingestion log.

    Only failed calls, a small fraction of the log, are stored as state. Outages are recomputed for
    accounts with failures in the micro-batch, so a late failure can merge two outages. Only changed
    outages are written.
    """
    failures_table = lake.account_table("state/failed_calls", _CALL_SCHEMA)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        failures_df = failed_calls(batch_df, "account_id", "ts")
        buckets = failures_table.insert_missing(failures_df, CALL_KEY).partitions
        if buckets:
            outage_table = get_outage_table(lake)
            accounts_df = broadcast_if_small(
                failures_df.select("account_id").distinct()
            )
            history_df = skew_safe_join(
                failures_table.read(buckets), accounts_df, ["account_id"], "left_semi"
            )
            outage_table.exchange(
                outage_table.read(accounts_df), outages(history_df, gap)
            )

    return runner.start(log, process_batch)


def outages(failures_df: DataFrame, gap: timedelta = OUTAGE_GAP) -> DataFrame:
    """Sessionize each account's distinct failed calls into outages, split at gaps over ``gap``.

    Calls in the same tumbling window of length ``gap`` always belong to one outage. Pre-aggregating
    them reduces a continuously failing account to one or two rows per day before sorting.
    """
    account_window = Window.partitionBy("account_id").orderBy("stretch")
    seconds_since_previous = seconds_between(lag("last").over(account_window), "first")
    return (
        failures_df.groupBy("account_id", period_number("ts", gap).alias("stretch"))
        .agg(
            F.min("ts").alias("first"),
            F.max("ts").alias("last"),
            count("*").alias("calls"),
            F.sum("errors").alias("errors"),
        )
        .withColumn("follows_gap", seconds_since_previous > gap.total_seconds())
        .withColumn("outage", count_if("follows_gap").over(account_window))
        .groupBy("account_id", "outage")
        .agg(
            F.min("first").alias("started_at"),
            F.max("last").alias("last_failed_at"),
            F.sum("calls").alias("failed_calls"),
            F.sum("errors").alias("errors"),
        )
        .drop("outage")
    )
