"""Portfolio holdings, allocation and performance queries."""

from pyspark.sql import DataFrame, SparkSession

from foliolake.operators import changes
from foliolake.reports import allocation, holdings, performance
from foliolake.sources.inputs import Inputs
from foliolake.sources.mapping import get_current_mapping


def portfolio_daily_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's daily value, cost basis, unrealized P&L and change in value."""
    return performance.compute_daily_value(Inputs(spark, data_dir).snapshots)


def time_weighted_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's daily and cumulative time-weighted price returns."""
    return performance.compute_time_weighted_returns(Inputs(spark, data_dir).snapshots)


def money_weighted_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's money-weighted return as a constant daily growth factor."""
    return performance.compute_money_weighted_returns(Inputs(spark, data_dir).snapshots)


def value_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute daily value changes to prices, FX rates, trades and opened or closed positions."""
    return performance.decompose_value_changes(Inputs(spark, data_dir).snapshots)


def realized_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each account's realized gains and losses per month."""
    return performance.compute_monthly_realized_gains(Inputs(spark, data_dir).snapshots)


def latest_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's most recent holdings, ranked by value."""
    inputs = Inputs(spark, data_dir)
    return allocation.rank_holdings(
        inputs.snapshots, get_current_mapping(inputs.mappings)
    )


def sector_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's daily sector weights."""
    inputs = Inputs(spark, data_dir)
    return allocation.compute_sector_weights(
        inputs.snapshots, get_current_mapping(inputs.mappings)
    )


def allocation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals across accounts, with subtotals by asset type, sector and industry."""
    inputs = Inputs(spark, data_dir)
    return allocation.compute_rollup_totals(
        inputs.snapshots, get_current_mapping(inputs.mappings)
    )


def currency_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's month-end currency exposure."""
    return allocation.compute_currency_exposure(Inputs(spark, data_dir).snapshots)


def portfolio_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's daily top position weights and Herfindahl index."""
    return allocation.compute_concentration(Inputs(spark, data_dir).snapshots)


def approx_pnl_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of unrealized position returns per sector and day."""
    inputs = Inputs(spark, data_dir)
    return allocation.compute_profit_quantiles(
        inputs.snapshots, get_current_mapping(inputs.mappings)
    )


def monthly_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each position's closing state and return per month."""
    return holdings.build_monthly_facts(Inputs(spark, data_dir).snapshots)


def holdings_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill holdings across outages to produce a continuous daily series."""
    return holdings.forward_fill_holdings(Inputs(spark, data_dir).snapshots)


def holding_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each continuous holding period per account and ticker, with its final state."""
    return holdings.find_holding_periods(Inputs(spark, data_dir).snapshots)


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum drawdown per account and ticker."""
    return holdings.compute_max_drawdowns(Inputs(spark, data_dir).snapshots)


def weekday_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily position returns by sector and day of the week."""
    inputs = Inputs(spark, data_dir)
    return holdings.summarize_returns_by_weekday(
        inputs.snapshots, get_current_mapping(inputs.mappings)
    )


def inferred_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer trades (open, increase, reduce, close) from consecutive snapshots."""
    return changes.infer_trades(Inputs(spark, data_dir).snapshots)
