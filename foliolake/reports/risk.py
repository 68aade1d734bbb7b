"""Risk reports: return correlations, betas and value at risk."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    regr_intercept,
    regr_r2,
    regr_slope,
    row_number,
    try_divide,
    when,
)

from foliolake.functions.aggregates import total
from foliolake.operators.components import with_connected_component
from foliolake.operators.daily import get_closing_positions
from foliolake.operators.distribution import skew_safe_join
from foliolake.operators.kernels import correlations, find_correlation_edges
from foliolake.operators.prices import build_return_series, compute_ticker_returns
from foliolake.operators.quantiles import exact_quantiles
from foliolake.operators.tiles import apply_to_all_pairs
from foliolake.sources.scratch import materialize

MIN_SHARED_DAYS = 20
TICKERS_PER_BLOCK = 256


def pairwise_correlations(
    snapshots: DataFrame,
    min_days: int = MIN_SHARED_DAYS,
    per_block: int = TICKERS_PER_BLOCK,
) -> DataFrame:
    """Compute return correlations for ticker pairs with at least ``min_days`` overlapping days.

    Only those days are used. The correlation is null if either ticker's returns are constant
    over them.
    """
    series = materialize(
        build_return_series(compute_ticker_returns(snapshots), min_days)
    )
    pairs = apply_to_all_pairs(
        series,
        "ticker",
        per_block,
        lambda tile: correlations(tile, min_days),
        "one string, other string, shared_days bigint, correlation double",
    )
    return pairs.select(
        least("one", "other").alias("ticker_a"),
        greatest("one", "other").alias("ticker_b"),
        "shared_days",
        "correlation",
    )


def correlated_groups(
    snapshots: DataFrame,
    threshold: float = 0.8,
    min_days: int = MIN_SHARED_DAYS,
    per_block: int = TICKERS_PER_BLOCK,
) -> DataFrame:
    """Group tickers into connected components linked by correlations of at least ``threshold``."""
    series = materialize(
        build_return_series(compute_ticker_returns(snapshots), min_days)
    )
    edges = materialize(
        apply_to_all_pairs(
            series,
            "ticker",
            per_block,
            lambda tile: find_correlation_edges(tile, min_days, threshold),
            "ticker string, peer string, links bigint",
        )
    )
    tickers = (
        series.select("ticker")
        .unionByName(edges, allowMissingColumns=True)
        .groupBy("ticker")
        .agg(total("links").alias("links"))
    )
    members = with_connected_component(
        tickers, "ticker", edges.select("ticker", "peer"), "group_ticker"
    )
    group_sizes = members.groupBy("group_ticker").agg(count("*").alias("group_size"))
    return skew_safe_join(members, group_sizes, ["group_ticker"]).select(
        "ticker", "group_ticker", "group_size", "links"
    )


def compute_betas(snapshots: DataFrame, min_days: int = 10) -> DataFrame:
    """Fit an OLS regression of each ticker's returns on the market return (the daily median)."""
    returns = materialize(compute_ticker_returns(snapshots))
    market_returns = exact_quantiles(
        returns, ["ingested_date"], "daily_return", {"market": 0.5}
    )
    y, x = col("daily_return"), col("market")
    market_varies = F.max(x) > F.min(x)
    ticker_varies = F.max(y) > F.min(y)
    return (
        skew_safe_join(returns, market_returns, ["ingested_date"])
        .groupBy("ticker")
        .agg(
            count("*").alias("days"),
            when(market_varies, regr_slope(y, x)).alias("beta"),
            when(market_varies, regr_intercept(y, x)).alias("alpha"),
            when(market_varies & ticker_varies, regr_r2(y, x)).alias("r_squared"),
        )
        .filter(col("days") >= min_days)
    )


def compute_historical_value_at_risk(snapshots: DataFrame) -> DataFrame:
    """Compute each account's one-day 95% value at risk (VaR) and expected shortfall.

    Every past day with returns is a scenario applied to the account's latest holdings. VaR is the
    smallest loss among the worst 5% of scenarios, and expected shortfall is their mean loss.
    """
    series = materialize(build_return_series(compute_ticker_returns(snapshots)))
    num_scenarios = series.select(explode("days")).distinct().count()
    tail_size = math.ceil(num_scenarios / 20)
    holdings = materialize(
        get_closing_positions(snapshots, ["current_value"]).fillna(0.0)
    )

    # Shuffle the series as arrays and explode them only after partitioning by account, so map-side
    # aggregation reduces them immediately. Rebalancing splits accounts too large for one task.
    losses = (
        skew_safe_join(holdings, series, ["ticker"])
        .hint("rebalance", "account_id")
        .select("account_id", "current_value", inline(arrays_zip("days", "returns")))
        .groupBy("account_id", "days")
        .agg(F.sum(-col("current_value") * col("returns")).alias("loss"))
    )
    # Scenarios with no returns for any holding have no row. Their zero losses rank before all gains.
    window = Window.partitionBy("account_id")
    rank_offset = when(
        col("loss") < 0, num_scenarios - count("*").over(window)
    ).otherwise(0)
    tail_losses = (
        losses.withColumn(
            "rank", row_number().over(window.orderBy(desc("loss"))) + rank_offset
        )
        .filter(col("rank") <= tail_size)
        .select("account_id", "loss", "rank")
    )
    value_at_risk = total(when(col("rank") == tail_size, col("loss")))
    return (
        holdings.unionByName(tail_losses, allowMissingColumns=True)
        .groupBy("account_id")
        .agg(
            F.sum("current_value").alias("portfolio_value"),
            when(lit(tail_size > 0), value_at_risk).alias("var_95"),
            try_divide(total("loss"), lit(tail_size)).alias("shortfall_95"),
        )
    )
