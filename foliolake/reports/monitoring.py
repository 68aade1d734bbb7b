"""Ingestion monitoring: runs, alarms, missed snapshots, and missing or late-arriving data."""

from collections.abc import Mapping
from datetime import time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    dayofmonth,
    explode,
    expr,
    from_utc_timestamp,
    inline,
    lit,
    make_timestamp_ltz,
    month,
    percentile_approx,
    row_number,
    struct,
    unix_date,
    when,
    year,
)

from foliolake.functions.aggregates import most_frequent, total
from foliolake.functions.dates import (
    date_sequence,
    period_number,
    period_start,
    seconds_between,
    utc_day,
)
from foliolake.functions.paths import ACCOUNT, POSITIONS
from foliolake.operators.calls import (
    ALARM_PERIOD,
    ALARM_THRESHOLD,
    CALL_KEY,
    deduplicate_calls,
    failed_calls,
)
from foliolake.operators.daily import ACCOUNT_DAY_KEY, account_history_window
from foliolake.operators.distribution import skew_safe_join
from foliolake.operators.lines import filter_dataset_files
from foliolake.operators.timeline import with_neighbours
from foliolake.sources.scratch import materialize

# Daily snapshot times in the schedule's time zone, and the grace period allowed for each.
SCHEDULE = {"open": time(8, 20), "midday": time(13, 20), "close": time(16, 30)}
SCHEDULE_ZONE = "Europe/Dublin"
SCHEDULE_GRACE = timedelta(minutes=60)

# A daily run reloads yesterday and today, so it misses files that are at least this many days late.
LATE_ARRIVAL_DAYS = 2


def compute_run_totals(log: DataFrame) -> DataFrame:
    """Summarize each ingestion run: record counts per dataset, totals, durations and outcome."""
    calls = deduplicate_calls(
        log, "account_id", "ts", "records", "fetch_seconds", "write_seconds"
    )
    fetch_seconds = total("fetch_seconds")
    write_seconds = total("write_seconds")
    return calls.groupBy("run_id", "account_id").agg(
        F.min("ts").alias("started_at"),
        count("*").alias("calls"),
        *(
            F.max(when(col("dataset") == name, col("records"))).alias(f"{name}_records")
            for name in (ACCOUNT, POSITIONS)
        ),
        total("records").alias("records"),
        fetch_seconds.alias("fetch_seconds"),
        write_seconds.alias("write_seconds"),
        # Round to six decimals first so floating-point error cannot round 0.485 down to 0.48.
        F.round(F.round(fetch_seconds + write_seconds, 6), 2).alias("duration_seconds"),
        bool_and(col("errors") <= 0).alias("succeeded"),
    )


def compute_error_rates(
    log: DataFrame, period: timedelta = ALARM_PERIOD, threshold: int = ALARM_THRESHOLD
) -> DataFrame:
    """Compute error counts and rates per period and dataset.

    A period with no calls produces no row and does not breach the threshold.
    """
    window = F.window("ts", f"{int(period.total_seconds())} seconds")
    return (
        deduplicate_calls(log, "ts")
        .groupBy(window, "dataset")
        .agg(
            count("*").alias("calls"),
            F.sum("errors").alias("errors"),
            expr("count_if(errors > 0) / count(*) AS error_rate"),
        )
        .select(
            col("window.start").alias("window_start"),
            "dataset",
            col("window.end").alias("window_end"),
            "calls",
            "errors",
            "error_rate",
            (col("errors") > threshold).alias("breached"),
        )
    )


def incidents(
    log: DataFrame, period: timedelta = ALARM_PERIOD, threshold: int = ALARM_THRESHOLD
) -> DataFrame:
    """Group consecutive periods that breach the error threshold into one row per incident.

    Each row has the time range, error count, number of affected accounts and most frequent error.
    """
    start = period_start(period_number("ts", period), period)
    errors = materialize(
        deduplicate_calls(log.filter("errors != 0"), "account_id", "ts", "error_text")
        .groupBy(start.alias("start"), "account_id", "error_text")
        .agg(F.sum("errors").alias("errors"), expr("count_if(errors > 0) AS failures"))
    )
    totals = errors.groupBy("start").agg(F.sum("errors").alias("errors"))
    breaches = materialize(
        _with_streak_start(totals.filter(col("errors") > threshold), period)
    )

    intervals = breaches.groupBy("started_at").agg(
        period_start(period_number(F.max("start"), period) + 1, period).alias(
            "cleared_at"
        ),
        count("*").alias("periods"),
        F.sum("errors").alias("errors"),
    )
    failures = skew_safe_join(
        errors.filter("failures > 0"), breaches.drop("errors"), ["start"]
    )
    affected = failures.groupBy("started_at").agg(
        count_distinct("account_id").alias("accounts")
    )
    top_errors = (
        failures.groupBy("started_at", "error_text")
        .agg(F.sum("failures").alias("failures"))
        .groupBy("started_at")
        .agg(most_frequent("error_text", "failures").alias("top_error"))
    )
    return intervals.join(affected, "started_at").join(top_errors, "started_at")


def find_missed_snapshots(
    log: DataFrame,
    schedule: Mapping[str, time] = SCHEDULE,
    time_zone: str = SCHEDULE_ZONE,
    grace_period: timedelta = SCHEDULE_GRACE,
) -> DataFrame:
    """Find the scheduled slots in which an account had no successful positions call.

    Snapshots are expected every day from an account's first call through its last. Each call's
    slot is derived from its timestamp, which allows an equi-join instead of a range join.
    """

    def explode_slots(day: Column) -> Column:
        def build_slot(name: str, due_time: time) -> Column:
            parts = map(
                lit, (due_time.hour, due_time.minute, due_time.second, time_zone)
            )
            due_at = make_timestamp_ltz(year(day), month(day), dayofmonth(day), *parts)
            return struct(due_at.alias("due_at"), lit(name).alias("slot"))

        return inline(array(*(build_slot(name, due) for name, due in schedule.items())))

    expected_slots = (
        log.groupBy("account_id")
        .agg(date_sequence(utc_day(F.min("ts")), utc_day(F.max("ts"))).alias("days"))
        .select("account_id", explode("days").alias("day"))
        .select("account_id", explode_slots(col("day")))
    )
    delay = seconds_between("due_at", "ts")
    attempts = (
        deduplicate_calls(log, "account_id", "ts")
        .withColumn("local_day", utc_day(from_utc_timestamp("ts", time_zone)))
        .select("*", explode_slots(col("local_day")))
        .filter((delay >= 0) & (delay < grace_period.total_seconds()))
        .groupBy("account_id", "due_at")
        .agg(
            count("*").alias("calls"),
            bool_or((col("dataset") == POSITIONS) & (col("errors") <= 0)).alias(
                "is_met"
            ),
        )
    )
    return (
        expected_slots.join(attempts.hint("merge"), ["account_id", "due_at"], "left")
        .fillna({"calls": 0, "is_met": False})
        .filter("NOT is_met")
        .withColumn("reason", when(col("calls") == 0, "not_run").otherwise("failed"))
        .drop("is_met")
    )


def reconcile_loads(log: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compare logged and silver row counts per account and day within silver's date range."""
    bounds = snapshots.agg(
        array(F.min("ingested_date"), F.max("ingested_date"))
    ).scalar()
    logged = (
        deduplicate_calls(
            log.filter(col("dataset") == POSITIONS), "account_id", "ts", "records"
        )
        .withColumn("ingested_date", utc_day("ts"))
        .filter(
            (col("errors") <= 0) & col("ingested_date").between(bounds[0], bounds[1])
        )
        .select(*ACCOUNT_DAY_KEY, "records")
    )
    stored = snapshots.select(*ACCOUNT_DAY_KEY, lit(1).alias("row"))
    difference = col("silver_rows") - col("logged_records")
    status = (
        when(difference < 0, "missing").when(difference > 0, "extra").otherwise("match")
    )
    return (
        logged.unionByName(stored, allowMissingColumns=True)
        .groupBy(*ACCOUNT_DAY_KEY)
        .agg(
            total("records").alias("logged_records"), count("row").alias("silver_rows")
        )
        .withColumns({"difference": difference, "status": status})
    )


def plan_late_file_backfills(files: DataFrame) -> DataFrame:
    """Return each account's contiguous date ranges with files too late for the daily run."""
    late_days = (
        filter_dataset_files(files, POSITIONS)
        .withColumn("days_late", datediff(utc_day("landed_at"), "ingested_date"))
        .filter(col("days_late") >= LATE_ARRIVAL_DAYS)
        .groupBy(*ACCOUNT_DAY_KEY)
        .agg(
            count("*").alias("files"),
            F.max("days_late").alias("days_late"),
            F.max("landed_at").alias("landed_at"),
        )
    )
    range_id = unix_date("ingested_date") - row_number().over(account_history_window())
    return (
        late_days.withColumn("run", range_id)
        .groupBy("account_id", "run")
        .agg(
            F.min("ingested_date").alias("start_date"),
            F.max("ingested_date").alias("end_date"),
            F.sum("files").alias("late_files"),
            F.max("days_late").alias("max_days_late"),
            F.max("landed_at").alias("ready_at"),
        )
        .drop("run")
    )


def compute_failure_staleness(log: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute data staleness and recovery time for each failed call.

    These use the account's last snapshot at or before the failure and its first snapshot after it.
    """
    failures = failed_calls(log, "account_id", "ts").drop("errors")
    snapshot_times = (
        snapshots.filter("ingested_timestamp IS NOT NULL")
        .selectExpr("account_id", "ingested_timestamp AS ts")
        .distinct()
        .withColumn("snapshot_at", col("ts"))
    )
    events = failures.unionByName(snapshot_times, allowMissingColumns=True)
    return (
        with_neighbours(events, ["account_id"], "ts", "snapshot_at")
        .filter("snapshot_at IS NULL")
        .select(
            *CALL_KEY,
            "account_id",
            col("ts").alias("failed_at"),
            col("previous").alias("last_snapshot_at"),
            col("following").alias("next_snapshot_at"),
            seconds_between("previous", "ts").alias("stale_seconds"),
            seconds_between("ts", "following").alias("recovery_seconds"),
        )
    )


def compute_latency_quantiles(log: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Compute approximate p50, p95 and p99 latencies per day, dataset and phase.

    The rank error is at most ``n / accuracy``.
    """
    phases = expr(
        "stack(2, 'fetch', fetch_seconds, 'write', write_seconds) AS (phase, seconds)"
    )
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    return (
        deduplicate_calls(log, "ts", "fetch_seconds", "write_seconds")
        .select(utc_day("ts").alias("log_date"), "dataset", phases)
        .filter("seconds IS NOT NULL")
        .groupBy("log_date", "dataset", "phase")
        .agg(
            count("*").alias("calls"),
            F.max("seconds").alias("max_seconds"),
            percentile_approx("seconds", list(quantiles.values()), accuracy).alias(
                "quantiles"
            ),
        )
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(quantiles)}
        )
        .drop("quantiles")
    )


def _with_streak_start(periods: DataFrame, period_length: timedelta) -> DataFrame:
    """Add ``started_at``, the first ``start`` in each streak of consecutive periods."""
    next_start = period_start(period_number("start", period_length) + 1, period_length)
    next_periods = periods.select(
        next_start.alias("start"), lit(True).alias("continues")
    )
    flagged = periods.join(next_periods, "start", "left")
    streak_start = when(col("continues").isNull(), col("start"))
    flagged = flagged.withColumns({"opens_at": streak_start, "series": lit("all")})
    return with_neighbours(flagged, ["series"], "start", "opens_at").select(
        *periods.columns, coalesce("opens_at", "previous").alias("started_at")
    )
