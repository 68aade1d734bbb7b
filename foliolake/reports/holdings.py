"""Position history: monthly facts, gap filling, holding periods, drawdowns and weekday effects."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    date_format,
    date_sub,
    explode,
    expr,
    lag,
    last,
    lit,
    row_number,
    stddev_samp,
    struct,
    trunc,
    try_divide,
    unix_date,
    weekday,
    when,
)

from foliolake.functions.aggregates import first_non_null, last_non_null
from foliolake.functions.dates import date_sequence
from foliolake.operators.assets import classify
from foliolake.operators.daily import (
    ACCOUNT_DAY_KEY,
    POSITION_KEY,
    aggregate_daily_positions,
    position_history_window,
)
from foliolake.operators.distribution import skew_safe_join
from foliolake.operators.transitions import build_day_timeline


def build_monthly_facts(snapshots: DataFrame) -> DataFrame:
    """Compute each position's monthly closing state and month-over-month return."""
    measures = ["quantity", "current_value", "unrealized_profit_loss"]
    month_window = Window.partitionBy(*POSITION_KEY).orderBy("month_start")
    is_consecutive_month = lag("month_start").over(month_window) == add_months(
        "month_start", -1
    )
    previous_close = when(is_consecutive_month, lag("close_price").over(month_window))
    return (
        _get_daily_closes(snapshots, *measures)
        .groupBy(*POSITION_KEY, trunc("ingested_date", "month").alias("month_start"))
        .agg(
            count("*").alias("days"),
            *(
                last_non_null(name, "ingested_date").alias(name)
                for name in ["close_price", *measures]
            ),
            avg("current_value").alias("average_value"),
        )
        .withColumn("monthly_return_pct", try_divide("close_price", previous_close) - 1)
    )


def forward_fill_holdings(snapshots: DataFrame) -> DataFrame:
    """Forward-fill holdings across calendar days on which an account has no data.

    A position is filled only up to the account's next day with data, so a sold position ends
    there. Null measures take the position's latest earlier value, with no look-ahead.
    """
    measures = ["quantity", "close_price", "current_value"]
    filled_closes = _get_daily_closes(
        snapshots, "quantity", "current_value"
    ).withColumns(
        {
            name: last(name, ignorenulls=True).over(position_history_window())
            for name in measures
        }
    )
    fill_end_date = coalesce(date_sub("following", 1), "ingested_date")
    return (
        skew_safe_join(filled_closes, build_day_timeline(snapshots), ACCOUNT_DAY_KEY)
        .withColumn("full_date", explode(date_sequence("ingested_date", fill_end_date)))
        .select(
            *POSITION_KEY,
            "full_date",
            col("ingested_date").alias("source_date"),
            (col("full_date") != col("ingested_date")).alias("is_filled"),
            *measures,
        )
    )


def find_holding_periods(snapshots: DataFrame) -> DataFrame:
    """Find each period of consecutive observed days on which an account held a ticker.

    Days with no data for the account do not end a period.
    """
    closes = _get_daily_closes(snapshots, "unrealized_profit_loss")
    period_id = col("remaining") + row_number().over(position_history_window())
    return (
        skew_safe_join(closes, build_day_timeline(snapshots), ACCOUNT_DAY_KEY)
        .withColumn("spell", period_id)
        .groupBy(*POSITION_KEY, "spell")
        .agg(
            F.min("ingested_date").alias("start_date"),
            F.max("ingested_date").alias("end_date"),
            count("*").alias("observed_days"),
            (F.min("remaining") == 1).alias("is_open"),
            first_non_null("close_price", "ingested_date").alias("first_close"),
            last_non_null("close_price", "ingested_date").alias("last_close"),
            last_non_null("unrealized_profit_loss", "ingested_date").alias(
                "last_profit"
            ),
        )
        .drop("spell")
    )


def compute_max_drawdowns(snapshots: DataFrame) -> DataFrame:
    """Compute each position's maximum drawdown, with its peak, trough and recovery dates."""
    close = col("close_price")
    day = col("ingested_date")
    date_tiebreaker = -unix_date(day)
    peak = F.max(struct(close.alias("price"), date_tiebreaker, day.alias("day")))
    drawdown = coalesce(1 - try_divide(close, "peak.price"), lit(0.0))
    trough = F.max(
        struct(drawdown.alias("depth"), date_tiebreaker, day.alias("day"), "peak")
    )
    has_drawdown = col("trough.depth") > 0
    has_recovered = (
        has_drawdown & (day > col("trough.day")) & (close >= col("trough.peak.price"))
    )
    return (
        _get_daily_closes(snapshots)
        .filter(close >= 0)
        .withColumn("peak", peak.over(position_history_window()))
        .withColumn("trough", trough.over(Window.partitionBy(*POSITION_KEY)))
        .groupBy(*POSITION_KEY)
        .agg(
            F.max("trough.depth").alias("max_drawdown"),
            F.max(when(has_drawdown, col("trough.peak.day"))).alias("peak_date"),
            F.max(when(has_drawdown, col("trough.day"))).alias("trough_date"),
            F.min(when(has_recovered, day)).alias("recovery_date"),
        )
    )


def summarize_returns_by_weekday(snapshots: DataFrame, mapping: DataFrame) -> DataFrame:
    """Compute the mean, stddev and positive share of daily returns per sector and weekday."""
    previous_close = lag("close_price").over(position_history_window())
    returns = (
        _get_daily_closes(snapshots)
        .withColumn(
            "change", try_divide(col("close_price") - previous_close, previous_close)
        )
        .filter("change IS NOT NULL")
    )
    return (
        classify(returns, mapping, "sector")
        .groupBy("sector", weekday("ingested_date").alias("day_of_week"))
        .agg(
            date_format(F.max("ingested_date"), "EEEE").alias("day_name"),
            count("*").alias("observations"),
            avg("change").alias("mean_return"),
            stddev_samp("change").alias("stddev_return"),
            expr("count_if(change > 0) / count(*) AS up_share"),
        )
    )


def _get_daily_closes(snapshots: DataFrame, *measures: str) -> DataFrame:
    daily = aggregate_daily_positions(snapshots, ["current_price", *measures])
    return daily.withColumnRenamed("current_price", "close_price")
