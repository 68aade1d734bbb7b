"""Alerts for large price moves between consecutive observations of a position.

In-order rows need only the position's latest observation. A late row may fall between two existing
ones and update or retract their alert, so every move is also stored in a date-partitioned journal.
Each move records both endpoints, so only partitions from the late row's date onward are needed,
regardless of the preceding gap. Batch cost therefore scales with lateness, not with history size.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from foliolake.concurrency import run_concurrently
from foliolake.days import DayRange
from foliolake.functions.dates import utc_day
from foliolake.operators.daily import POSITION_KEY
from foliolake.operators.distribution import broadcast_if_small, skew_safe_join
from foliolake.operators.timeline import with_neighbours
from foliolake.sources.lake import Lake
from foliolake.sources.scratch import cached, materialize
from foliolake.sources.tables import PartitionedTable
from foliolake.streaming.changes import ChangeTable
from foliolake.streaming.runner import Runner

ALERT_THRESHOLD = 0.05
# Prevent floating-point error from triggering an alert for a move exactly at the threshold.
_ROUNDING_MARGIN = 1e-9

_OBSERVATION_SCHEMA = {
    "account_id": "bigint",
    "ticker": "string",
    "seen_at": "timestamp",
    "price": "double",
}
_PRICE_MOVE_SCHEMA = _OBSERVATION_SCHEMA | {
    "previous_at": "timestamp",
    "previous_price": "double",
}
PRICE_ALERT_SCHEMA = {
    "account_id": "bigint",
    "ticker": "string",
    "seen_at": "timestamp",
    "previous_at": "timestamp",
    "price": "double",
    "previous_price": "double",
    "move_pct": "double",
}


def get_alert_table(lake: Lake) -> ChangeTable:
    """Return the alert table, with one row per observation whose move exceeds the threshold."""
    layout = lake.event_table("price_alerts", PRICE_ALERT_SCHEMA, "seen_at")
    return ChangeTable(layout, [*POSITION_KEY, "seen_at"])


def start_price_alerts(
    lake: Lake, snapshots: DataFrame, runner: Runner, threshold: float = ALERT_THRESHOLD
) -> StreamingQuery:
    """Start a streaming query that updates the alert table from snapshot rows."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        update_price_alerts(lake, batch_df, threshold)

    return runner.start(snapshots, process_batch)


def update_price_alerts(
    lake: Lake, batch_df: DataFrame, threshold: float = ALERT_THRESHOLD
) -> None:
    """Update price alerts and state from one micro-batch of snapshot rows.

    The latest observations are written last. A batch replayed before that write is processed
    identically; after it, its rows are treated as late data and resolved from the journal.
    """
    journal_table = lake.event_table("state/price_moves", _PRICE_MOVE_SCHEMA, "seen_at")
    latest_table = ChangeTable(
        lake.account_table("state/latest_prices", _OBSERVATION_SCHEMA), POSITION_KEY
    )
    incoming_df = batch_df.selectExpr(
        *POSITION_KEY, "ingested_timestamp AS seen_at", "current_price AS price"
    )
    incoming_df = incoming_df.dropna()
    if incoming_df.isEmpty():
        return

    latest_df = materialize(latest_table.read(incoming_df.select(*POSITION_KEY)))
    observations_df = _deduplicate_observations(
        incoming_df, _with_history(latest_df, journal_table, incoming_df)
    )
    is_alert = (col("previous_price") > 0) & (
        F.abs("move_pct") > threshold + _ROUNDING_MARGIN
    )
    with cached(_compute_price_moves(observations_df)) as moves_df:
        changed_df = moves_df.filter("is_changed")
        # Only existing observations can have an alert to retract, so skip new ones without alerts.
        alert_changes_df = changed_df.filter(is_alert | col("was_known"))
        run_concurrently(
            lake.spark,
            lambda: get_alert_table(lake).upsert(alert_changes_df, keep=is_alert),
            lambda: journal_table.append(changed_df),
        )
        latest_table.upsert(changed_df.filter("is_latest"))


def _with_history(
    latest_df: DataFrame, journal_table: PartitionedTable, incoming_df: DataFrame
) -> DataFrame:
    """Return the latest observations plus the historical ones surrounding any late rows."""
    earliest_df = incoming_df.groupBy(*POSITION_KEY).agg(
        F.min("seen_at").alias("earliest")
    )
    late_df = latest_df.join(earliest_df, list(POSITION_KEY)).filter(
        "earliest <= seen_at"
    )
    bound_exprs = F.min(utc_day("earliest")), F.min("account_id"), F.max("account_id")
    start_date, *account_range = late_df.agg(*bound_exprs).first()
    if start_date is None:
        return latest_df
    # The journal is sorted by account, so this filter skips most data when few rows are late.
    moves_df = journal_table.read(DayRange(start_date, date.max)).filter(
        col("account_id").between(*account_range)
    )
    late_df = broadcast_if_small(late_df.select(*POSITION_KEY))
    endpoints = expr(
        "stack(2, seen_at, price, previous_at, previous_price) AS (seen_at, price)"
    )
    history_df = skew_safe_join(moves_df, late_df, POSITION_KEY, "left_semi").select(
        *POSITION_KEY, endpoints
    )
    return latest_df.unionByName(history_df.dropna())


def _deduplicate_observations(
    incoming_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Deduplicate observations by position and timestamp, keeping the highest price."""
    return (
        incoming_df.withColumn("is_new", lit(True))
        .unionByName(existing_df.withColumn("is_new", lit(False)))
        .groupBy(*POSITION_KEY, "seen_at")
        .agg(
            expr(
                "struct(seen_at, max(price) AS price, bool_or(is_new) AS is_new) AS now"
            ),
            expr("NOT bool_and(is_new) AS was_known"),
        )
    )


def _compute_price_moves(observations_df: DataFrame) -> DataFrame:
    """Compute moves between consecutive observations, flagged as changed if either one is new."""
    return with_neighbours(observations_df, POSITION_KEY, "seen_at", "now").selectExpr(
        *POSITION_KEY,
        "seen_at",
        "now.price",
        "previous.seen_at AS previous_at",
        "previous.price AS previous_price",
        "try_divide(now.price - previous.price, previous.price) AS move_pct",
        "was_known",
        "now.is_new OR previous.is_new AS is_changed",
        "following IS NULL AS is_latest",
    )
