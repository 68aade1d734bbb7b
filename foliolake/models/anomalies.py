"""Anomaly detection for new snapshots against per-account baselines.

Each snapshot is described by a few signals: the change in row count, value and cost since the
previous snapshot, the share of incomplete rows, and metrics of the call that fetched it. Each
signal's mean and variance are estimated from the account's history and shrunk toward the global
estimates, so that a new or low-variance account is not flagged for every small change.

Two faults are always anomalous, regardless of frequency: rows with a null timestamp, and a
successful call with no matching snapshot.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    isnull,
    lit,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from foliolake.functions.aggregates import total
from foliolake.functions.dates import seconds_between, utc_day
from foliolake.functions.paths import POSITIONS
from foliolake.models.backtest import Backtest
from foliolake.operators.calls import deduplicate_calls
from foliolake.operators.distribution import skew_safe_join
from foliolake.operators.timeline import with_neighbours
from foliolake.sources.scratch import materialize

_TIMESTAMP_COLUMN = "ingested_timestamp"

# SQL expressions over a snapshot (``now``), its ingestion ``call`` and its predecessor (``before``).
SIGNALS = {
    "size_change": "ln(now.rows / before.rows)",
    "value_change": "now.value - before.value",
    "cost_change": "now.cost - before.cost",
    "hole_share": "now.holes / now.rows",
    "unlogged_share": "(now.rows - call.records) / greatest(now.rows, call.records)",
    "fetch_time": "asinh(call.fetch_seconds)",
}
FAULT_CONDITIONS = {"untimed": f"{_TIMESTAMP_COLUMN} IS NULL", "lost": "now IS NULL"}

# Weight of the global prior, as an equivalent number of the account's own snapshots.
_PRIOR_SNAPSHOTS = 10
# Floor on the standard deviation, so a constant signal still gets a finite score.
_MIN_STDDEV = 0.01
# A snapshot matches a call only if its timestamp is at most this many seconds after the call.
_MAX_CALL_SECONDS = 900


def score_snapshots(
    snapshots: DataFrame, log: DataFrame, scored_days: int = 14, threshold: float = 6.0
) -> DataFrame:
    """Score each snapshot in the last ``scored_days`` against a baseline from earlier days.

    ``score`` is the largest absolute z-score across signals, and ``top_signal`` names that signal.
    Rows with a null timestamp are grouped into one ``untimed`` snapshot per account and day. A call
    that fetched records but has no timestamped snapshot is reported as ``lost``, with the call's
    timestamp and zero rows, unless it falls after the latest snapshot date.
    """
    days_since_cutoff = datediff(
        "ingested_date", lit(Backtest.on_last_days(snapshots, scored_days).cutoff)
    )
    is_new = days_since_cutoff > 0
    signals = materialize(
        _compute_signals(snapshots, log).filter(days_since_cutoff <= scored_days)
    )
    moments = struct(*(_moments(name).alias(name) for name in SIGNALS))
    account_moments = (
        signals.filter(~is_new).groupBy("account_id").agg(moments.alias("own"))
    )
    global_moments = signals.filter(~is_new).agg(moments).scalar()

    scores = {name: _deviation(name) for name in SIGNALS}
    scores |= {name: when(col(name), 1 / _MIN_STDDEV) for name in FAULT_CONDITIONS}
    top_signal = greatest(
        *(
            struct(scores[name].alias("score"), lit(name).alias("name"))
            for name in scores
        )
    )
    return (
        skew_safe_join(signals.filter(is_new), account_moments, ["account_id"], "left")
        .withColumn("common", global_moments)
        .withColumn("worst", top_signal)
        .select(
            "account_id",
            _TIMESTAMP_COLUMN,
            "ingested_date",
            "snapshot_rows",
            "worst.score",
            col("worst.name").alias("top_signal"),
            (col("worst.score") > threshold).alias("is_anomaly"),
        )
    )


def _moments(signal: str) -> Column:
    return struct(
        count(signal).alias("size"),
        avg(signal).alias("mean"),
        avg(F.pow(signal, 2)).alias("mean_square"),
    )


def _deviation(signal: str) -> Column:
    """Return a signal's absolute z-score from account (``own``) and global (``common``) moments."""
    sample_size = zeroifnull(f"own.{signal}.size")

    def shrink_moment(moment: str) -> Column:
        account_moment, global_moment = (
            zeroifnull(f"{source}.{signal}.{moment}") for source in ("own", "common")
        )
        return (sample_size * account_moment + _PRIOR_SNAPSHOTS * global_moment) / (
            sample_size + _PRIOR_SNAPSHOTS
        )

    mean = shrink_moment("mean")
    variance = greatest(shrink_moment("mean_square") - mean**2, lit(_MIN_STDDEV**2))
    return F.round(F.abs(col(signal) - mean) / sqrt(variance), 6)


def _compute_signals(snapshots: DataFrame, log: DataFrame) -> DataFrame:
    """Return one row per snapshot with a column per signal, null where it cannot be computed."""
    snapshot_stats = materialize(_aggregate_snapshots(snapshots))
    timestamped = with_neighbours(
        snapshot_stats.dropna(subset=_TIMESTAMP_COLUMN),
        ["account_id"],
        _TIMESTAMP_COLUMN,
        "now",
    )
    timestamped = timestamped.selectExpr(
        "account_id", _TIMESTAMP_COLUMN, "now", "previous AS before"
    )
    events = timestamped.unionByName(
        _get_successful_fetches(log), allowMissingColumns=True
    )
    events = with_neighbours(events, ["account_id"], _TIMESTAMP_COLUMN, "call")

    matching_call = when(
        seconds_between("previous.ts", _TIMESTAMP_COLUMN) <= _MAX_CALL_SECONDS,
        col("previous"),
    )
    snapshot_events = events.filter("now IS NOT NULL").withColumn("call", matching_call)
    matched_keys = snapshot_events.select(
        "account_id", col("call.ts").alias(_TIMESTAMP_COLUMN)
    ).distinct()
    call_events = events.filter("now IS NULL AND coalesce(call.records, 1) > 0")
    return (
        snapshot_events.unionByName(
            skew_safe_join(call_events, matched_keys, matched_keys.columns, "left_anti")
        )
        .unionByName(
            snapshot_stats.filter(isnull(_TIMESTAMP_COLUMN)), allowMissingColumns=True
        )
        .select(
            "account_id",
            _TIMESTAMP_COLUMN,
            coalesce("now.day", utc_day(_TIMESTAMP_COLUMN)).alias("ingested_date"),
            zeroifnull("now.rows").alias("snapshot_rows"),
            *(
                expr(expression).alias(name)
                for name, expression in (SIGNALS | FAULT_CONDITIONS).items()
            ),
        )
    )


def _aggregate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Compute row counts and totals per snapshot. Totals use asinh, a log-like scale defined at 0."""
    is_incomplete = expr(
        "ticker IS NULL OR quantity + current_price + current_value IS NULL"
    )
    stats = struct(
        _TIMESTAMP_COLUMN,
        F.max("ingested_date").alias("day"),
        count("*").alias("rows"),
        count_if(is_incomplete).alias("holes"),
        asinh(total("current_value")).alias("value"),
        asinh(total("total_cost")).alias("cost"),
    )
    fallback_day = when(isnull(_TIMESTAMP_COLUMN), col("ingested_date")).alias("day")
    grouped = snapshots.groupBy("account_id", _TIMESTAMP_COLUMN, fallback_day)
    return grouped.agg(stats.alias("now")).drop("day")


def _get_successful_fetches(log: DataFrame) -> DataFrame:
    """Return the successful positions calls, keyed by the same timestamp column as the snapshots."""
    call_columns = ["ts", "records", "fetch_seconds"]
    calls = deduplicate_calls(
        log.filter(col("dataset") == POSITIONS), "account_id", *call_columns
    )
    return calls.filter("errors <= 0").select(
        "account_id",
        col("ts").alias(_TIMESTAMP_COLUMN),
        struct(*call_columns).alias("call"),
    )
