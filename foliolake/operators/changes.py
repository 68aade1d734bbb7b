"""Derive position history and trades from periodic full snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, struct, when

from foliolake.operators.daily import POSITION_KEY, drop_null_tickers
from foliolake.operators.timeline import with_neighbours
from foliolake.operators.transitions import build_snapshot_timeline, transitions

_TIMESTAMP_COLUMN = "ingested_timestamp"


def position_versions(snapshots: DataFrame) -> DataFrame:
    """Build SCD Type 2 position history, with one validity interval per run of unchanged snapshots.

    A version ends at the account's first snapshot that lacks the ticker or has a different quantity
    or average price. Only these change points, a small fraction of all rows, are sorted.
    """
    timestamped = snapshots.filter(col(_TIMESTAMP_COLUMN).isNotNull())
    timeline = build_snapshot_timeline(
        timestamped.select("account_id", _TIMESTAMP_COLUMN).distinct()
    )
    position_transitions = transitions(
        drop_null_tickers(timestamped),
        timeline,
        _TIMESTAMP_COLUMN,
        ["quantity", "avg_price_paid"],
    )
    changes = position_transitions.filter(
        "NOT (held_before AND held_after AND quantity_before <=> quantity_after"
        " AND avg_price_paid_before <=> avg_price_paid_after)"
    ).select(
        *POSITION_KEY,
        _TIMESTAMP_COLUMN,
        "held_after",
        col("quantity_after").alias("quantity"),
        col("avg_price_paid_after").alias("avg_price_paid"),
        struct(_TIMESTAMP_COLUMN, "remaining").alias("change"),
    )
    ordered_changes = with_neighbours(
        changes, POSITION_KEY, _TIMESTAMP_COLUMN, "change"
    )
    return ordered_changes.filter("held_after").select(
        *POSITION_KEY,
        col(_TIMESTAMP_COLUMN).alias("valid_from"),
        col("following")[_TIMESTAMP_COLUMN].alias("valid_to"),
        col("following").isNull().alias("is_current"),
        "quantity",
        "avg_price_paid",
        expr("change.remaining - coalesce(following.remaining, 0)").alias("snapshots"),
    )


def infer_trades(snapshots: DataFrame) -> DataFrame:
    """Infer trades from quantity changes between an account's consecutive snapshots.

    A snapshot with any null ticker or quantity is skipped entirely, since the missing values would
    be interpreted as sales. An account's first snapshot produces no trades. Stock splits and ticker
    renames appear as trades.
    """
    complete_snapshots = (
        snapshots.filter(col(_TIMESTAMP_COLUMN).isNotNull())
        .groupBy("account_id", _TIMESTAMP_COLUMN)
        .agg(
            expr("bool_and(ticker IS NOT NULL AND quantity IS NOT NULL) AS is_complete")
        )
        .filter("is_complete")
        .drop("is_complete")
    )
    timeline = build_snapshot_timeline(complete_snapshots)
    position_transitions = transitions(
        snapshots, timeline, _TIMESTAMP_COLUMN, ["quantity", "current_price"]
    )
    quantity_before = col("quantity_before")
    quantity_after = col("quantity_after")
    trade_kind = (
        when(quantity_before == 0, "open")
        .when(quantity_after == 0, "close")
        .when(quantity_after > quantity_before, "increase")
        .otherwise("reduce")
    )
    return (
        position_transitions.fillna(0.0, ["quantity_before", "quantity_after"])
        .filter(~col("is_first") & (quantity_before != quantity_after))
        .select(
            *POSITION_KEY,
            col(_TIMESTAMP_COLUMN).alias("seen_at"),
            trade_kind.alias("kind"),
            quantity_before,
            quantity_after,
            coalesce("current_price_after", "current_price_before").alias("price"),
        )
    )
