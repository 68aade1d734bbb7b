"""Daily position facts: open, close, profit and the change since the previous close."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, lag, struct, try_divide, when

from foliolake.days import DayRange
from foliolake.functions.aggregates import first_non_null
from foliolake.functions.dates import date_id
from foliolake.operators.daily import (
    POSITION_KEY,
    SNAPSHOT_ORDER,
    aggregate_daily_positions,
    position_history_window,
)

_CLOSING_COLUMNS = (
    "asset_currency",
    "avg_price_paid",
    "current_price",
    "quantity",
    "current_value",
    "fx_impact",
    "total_cost",
    "unrealized_profit_loss",
)


def build_daily_bars(snapshots: DataFrame) -> DataFrame:
    """Compute each position's opening price and closing state per day."""
    return aggregate_daily_positions(
        snapshots,
        _CLOSING_COLUMNS,
        first_non_null("current_price", SNAPSHOT_ORDER).alias("open_price"),
        F.max("ingested_timestamp").alias("ingested_timestamp"),
        count("*").alias("snapshot_rows"),
    ).withColumnRenamed("current_price", "close_price")


def with_previous_close(bars: DataFrame) -> DataFrame:
    """Add the date and close price of the position's previous bar. Null closes are not skipped."""
    window = position_history_window()
    return bars.select(
        "*",
        lag("ingested_date").over(window).alias("previous_date"),
        lag("close_price").over(window).alias("previous_close"),
    )


def with_measures(bars: DataFrame, window_start: Column | None = None) -> DataFrame:
    """Add the derived measures and date key to the output of ``with_previous_close``.

    If ``window_start`` is given, previous closes more than one day before it are ignored. Both
    ``_pct`` measures are fractions. They are null when the divisor is null or zero, because a
    result of 0 would imply breaking even.
    """
    previous_close = col("previous_close")
    if window_start is not None:
        previous_close = when(
            col("previous_date") >= date_sub(window_start, 1), previous_close
        )
    price_change = col("close_price") - previous_close
    return bars.withColumns(
        {
            "unrealized_profit_loss_pct": try_divide(
                "unrealized_profit_loss", "total_cost"
            ),
            "price_change": price_change,
            "daily_return_pct": try_divide(price_change, previous_close),
            "date_id": date_id("ingested_date"),
        }
    ).drop("previous_date", "previous_close")


def build_position_facts(
    snapshots: DataFrame, bridge_gaps: bool = True, prior_facts: DataFrame | None = None
) -> DataFrame:
    """Build one fact row per account, ticker and day with snapshots.

    With ``bridge_gaps``, a return is computed against the position's previous fact regardless of
    age, so it depends on how many days are loaded at once. Otherwise it uses the previous day's
    close or is null, which keeps daily runs, backfills and streams consistent. ``prior_facts`` must
    predate all the snapshots and supplies the previous closes for the first returns.
    """
    bars = build_daily_bars(snapshots)
    if prior_facts is None:
        bars = with_previous_close(bars)
    else:
        latest_close = F.max(struct("ingested_date", "close_price")).alias("last")
        prior_closes = (
            prior_facts.groupBy(*POSITION_KEY)
            .agg(latest_close)
            .select(*POSITION_KEY, "last.*")
        )
        bars = with_previous_close(
            bars.unionByName(prior_closes, allowMissingColumns=True)
        )
        bars = bars.filter("snapshot_rows IS NOT NULL")
    return with_measures(bars, None if bridge_gaps else col("ingested_date"))


def build_facts_for_days(
    snapshots: DataFrame, days: DayRange, bridge_gaps: bool = True
) -> DataFrame:
    """Build the facts for ``days`` from a single snapshot scan with a one-day lookback."""
    snapshots_with_lookback = snapshots.filter(days.with_lookback().covers())
    return build_position_facts(snapshots_with_lookback, bridge_gaps).filter(
        days.covers()
    )
