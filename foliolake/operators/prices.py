"""Build one price series per ticker from the snapshots of all accounts."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    collect_list,
    datediff,
    lag,
    size,
    sort_array,
    struct,
    unix_date,
    when,
)

from foliolake.functions.aggregates import last_non_null
from foliolake.functions.dates import is_weekend

TICKER_DAY_KEY = ("ticker", "ingested_date")


def ticker_history_window() -> WindowSpec:
    """Return a per-ticker window ordered by date. Expects one row per ticker and day."""
    return Window.partitionBy("ticker").orderBy(unix_date("ingested_date"))


def filter_valid_quotes(snapshots: DataFrame) -> DataFrame:
    """Return snapshot rows that have a ticker, a timestamp and a positive price."""
    return snapshots.filter(
        "ticker IS NOT NULL AND ingested_timestamp IS NOT NULL AND current_price > 0"
    )


def get_closing_prices(snapshots: DataFrame) -> DataFrame:
    """Return each ticker's latest quote per day as ``close_price``, taking the highest on a tie."""
    close_price = last_non_null("current_price", "ingested_timestamp")
    return (
        filter_valid_quotes(snapshots)
        .groupBy("ingested_date", "ticker")
        .agg(close_price.alias("close_price"))
    )


def with_returns(prices: DataFrame) -> DataFrame:
    """Add ``daily_return`` relative to the previous calendar day's close, for weekdays only.

    Prices do not change at weekends, and those zero returns would bias downstream statistics.
    """
    window = ticker_history_window()
    is_consecutive_day = (
        datediff("ingested_date", lag("ingested_date").over(window)) == 1
    )
    daily_return = col("close_price") / lag("close_price").over(window) - 1
    is_valid_return = is_consecutive_day & ~is_weekend("ingested_date")
    return prices.withColumn("daily_return", when(is_valid_return, daily_return))


def compute_ticker_returns(snapshots: DataFrame) -> DataFrame:
    """Return one row per ticker and weekday with a non-null ``daily_return``."""
    returns = with_returns(get_closing_prices(snapshots)).filter(
        "daily_return IS NOT NULL"
    )
    return returns.select(*TICKER_DAY_KEY, "daily_return")


def build_return_series(returns: DataFrame, min_days: int = 1) -> DataFrame:
    """Collect epoch ``days`` and ``returns`` for each ticker with at least ``min_days`` returns.

    Both arrays are sorted by date and have at most one element per calendar day.
    """
    point = struct(unix_date("ingested_date").alias("day"), "daily_return")
    return (
        returns.groupBy("ticker")
        .agg(sort_array(collect_list(point)).alias("points"))
        .filter(size("points") >= min_days)
        .selectExpr("ticker", "points.day AS days", "points.daily_return AS returns")
    )
