"""Market data derived from all accounts' snapshots: OHLC bars, movers, splits and exchange rates.

Prices are in the asset's currency and are not split-adjusted, except in
``compute_split_adjusted_prices``. The first aggregation reduces even the most widely held ticker
to one row per day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    expr,
    lag,
    lit,
    product,
    row_number,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from foliolake.functions.aggregates import first_non_null, last_non_null
from foliolake.operators.assets import classify
from foliolake.operators.daily import aggregate_daily_positions, position_history_window
from foliolake.operators.distribution import skew_safe_join
from foliolake.operators.prices import (
    TICKER_DAY_KEY,
    get_closing_prices,
    filter_valid_quotes,
    ticker_history_window,
    with_returns,
)
from foliolake.operators.quantiles import exact_quantiles
from foliolake.operators.smoothing import with_exponential_average
from foliolake.sources.scratch import materialize

# A stock split changes a position's quantity by a ratio outside this range, while the relative
# change in its cost stays below the tolerance.
NORMAL_QUANTITY_RATIO = (0.7, 1.4)
UNCHANGED_COST_TOLERANCE = 0.01


def compute_price_bars(snapshots: DataFrame) -> DataFrame:
    """Compute daily OHLC bars per ticker, with the return since the previous bar."""
    previous_close = lag("close_price").over(ticker_history_window())
    return (
        filter_valid_quotes(snapshots)
        .groupBy(*TICKER_DAY_KEY)
        .agg(
            first_non_null("current_price", "ingested_timestamp").alias("open_price"),
            F.max("current_price").alias("high_price"),
            F.min("current_price").alias("low_price"),
            last_non_null("current_price", "ingested_timestamp").alias("close_price"),
            count_distinct("account_id").alias("accounts"),
        )
        .select(
            "*",
            lag("ingested_date").over(ticker_history_window()).alias("previous_date"),
            ((col("close_price") - previous_close) / previous_close).alias(
                "daily_return_pct"
            ),
        )
    )


def rank_top_movers(
    snapshots: DataFrame, mapping: DataFrame, top_n: int = 5
) -> DataFrame:
    """Rank each weekday's top gainers and losers, breaking ties at ten decimals by ticker."""
    daily_return = col("daily_return")
    rank_window = Window.partitionBy("ingested_date", "side").orderBy(
        desc(F.abs(F.round(daily_return, 10))), "ticker"
    )
    movers = (
        with_returns(get_closing_prices(snapshots))
        .filter(daily_return != 0)
        .withColumn("side", when(daily_return > 0, "gainer").otherwise("loser"))
        .withColumn("mover_rank", row_number().over(rank_window))
        .filter(col("mover_rank") <= top_n)
    )
    return classify(movers, mapping, "sector").select(
        "ingested_date",
        "side",
        "mover_rank",
        "ticker",
        "sector",
        "close_price",
        daily_return.alias("daily_return_pct"),
    )


def compute_moving_statistics(
    snapshots: DataFrame, ema_weight: float = 0.1
) -> DataFrame:
    """Compute 7- and 30-day moving average prices, 30-day volatility and an EMA per ticker."""
    window_7d, window_30d = (
        ticker_history_window().rangeBetween(1 - days, 0) for days in (7, 30)
    )
    statistics = with_returns(get_closing_prices(snapshots)).select(
        *TICKER_DAY_KEY,
        "close_price",
        avg("close_price").over(window_7d).alias("mean_7d"),
        avg("close_price").over(window_30d).alias("mean_30d"),
        stddev_samp("daily_return").over(window_30d).alias("volatility_30d"),
    )
    return with_exponential_average(
        statistics, ["ticker"], "ingested_date", "close_price", ema_weight, "ema"
    )


def detect_splits(snapshots: DataFrame) -> DataFrame:
    """Detect stock splits: days when quantity changed but cost did not for most holders."""
    history_window = position_history_window()
    quantity = col("quantity")
    cost = col("total_cost")
    ratio = try_divide(quantity, "previous_quantity")
    is_affected = ~ratio.between(*NORMAL_QUANTITY_RATIO) & (
        F.abs(cost - col("previous_cost"))
        < UNCHANGED_COST_TOLERANCE * col("previous_cost")
    )
    # Nearly all holders are unaffected, and those aggregate to one row per ticker and day.
    holders = materialize(
        aggregate_daily_positions(snapshots, ["quantity", "total_cost"])
        .filter((quantity > 0) & (cost > 0))
        .select(
            "*",
            lag("ingested_date").over(history_window).alias("previous_date"),
            lag(quantity).over(history_window).alias("previous_quantity"),
            lag(cost).over(history_window).alias("previous_cost"),
        )
        .filter(datediff("ingested_date", "previous_date") == 1)
        .withColumn(
            "change", when(is_affected, struct("account_id", ratio.alias("ratio")))
        )
        .groupBy(*TICKER_DAY_KEY, "change")
        .count()
        .select(*TICKER_DAY_KEY, "change.ratio", "count")
    )
    splits = (
        holders.groupBy(*TICKER_DAY_KEY)
        .agg(F.sum("count").alias("holders"), count("ratio").alias("affected"))
        .filter("2 * affected > holders")
    )
    medians = exact_quantiles(holders, TICKER_DAY_KEY, "ratio", {"split_ratio": 0.5})
    return skew_safe_join(splits, medians.drop("observations"), TICKER_DAY_KEY)


def compute_split_adjusted_prices(snapshots: DataFrame) -> DataFrame:
    """Adjust each ticker's closing prices for all later splits and compute adjusted returns."""
    splits = detect_splits(snapshots).select(*TICKER_DAY_KEY, "split_ratio")
    later_days_window = (
        Window.partitionBy("ticker")
        .orderBy(desc("ingested_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    split_factor = coalesce(product("split_ratio").over(later_days_window), lit(1.0))
    price = col("adjusted_price")
    previous_price = lag(price).over(ticker_history_window())
    return (
        get_closing_prices(snapshots)
        .join(splits, list(TICKER_DAY_KEY), "full")
        .withColumn("split_factor", split_factor)
        .filter("close_price IS NOT NULL")
        .withColumn("adjusted_price", try_divide("close_price", "split_factor"))
        .withColumn(
            "adjusted_return_pct", try_divide(price - previous_price, previous_price)
        )
        .drop("split_ratio")
    )


def compute_exchange_rates(snapshots: DataFrame) -> DataFrame:
    """Compute the exact daily median and 5th and 95th percentiles of implied exchange rates.

    Rates are in account currency per unit of asset currency. A position's price is in the asset
    currency and its value in the account currency, so each row implies a rate.
    """
    keys = ["ingested_date", "asset_currency", "account_currency"]
    rates = (
        snapshots.dropna(subset=keys)
        .filter("quantity > 0 AND current_price > 0 AND current_value > 0")
        .withColumn(
            "implied", expr("try_divide(current_value, quantity * current_price)")
        )
    )
    quantiles = {"rate": 0.5, "rate_p05": 0.05, "rate_p95": 0.95}
    return exact_quantiles(rates, keys, "implied", quantiles)
