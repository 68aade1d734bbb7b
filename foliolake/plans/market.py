"""Price, risk and portfolio overlap queries across all accounts."""

from pyspark.sql import DataFrame, SparkSession

from foliolake.reports import market, overlap, risk
from foliolake.sources.inputs import Inputs
from foliolake.sources.mapping import get_current_mapping


def ticker_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily OHLC price bars for each ticker."""
    return market.compute_price_bars(Inputs(spark, data_dir).snapshots)


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weekday's top five gainers and losers, with their sectors."""
    inputs = Inputs(spark, data_dir)
    return market.rank_top_movers(
        inputs.snapshots, get_current_mapping(inputs.mappings)
    )


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages and rolling volatility for each ticker."""
    return market.compute_moving_statistics(Inputs(spark, data_dir).snapshots)


def split_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stock splits from quantity changes with an unchanged cost basis."""
    return market.detect_splits(Inputs(spark, data_dir).snapshots)


def split_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute split-adjusted prices and returns for each ticker."""
    return market.compute_split_adjusted_prices(Inputs(spark, data_dir).snapshots)


def implied_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily exchange rates implied by position values."""
    return market.compute_exchange_rates(Inputs(spark, data_dir).snapshots)


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return correlations for ticker pairs with at least 20 overlapping days."""
    return risk.pairwise_correlations(Inputs(spark, data_dir).snapshots)


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers with highly correlated returns."""
    return risk.correlated_groups(Inputs(spark, data_dir).snapshots)


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's beta relative to the market."""
    return risk.compute_betas(Inputs(spark, data_dir).snapshots)


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's one-day historical value at risk and expected shortfall."""
    return risk.compute_historical_value_at_risk(Inputs(spark, data_dir).snapshots)


def co_held_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for ticker pairs held in the same account."""
    return overlap.tickers_held_together(Inputs(spark, data_dir).snapshots)


def similar_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs with high Jaccard similarity between the tickers they have held."""
    return overlap.find_similar_accounts(Inputs(spark, data_dir).snapshots)
