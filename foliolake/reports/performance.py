"""Account performance reports: value, returns, value change attribution and realized gains.

Each report first aggregates to one row per account and day, so a window over an account's history
is bounded by the number of days, regardless of how many positions the account holds.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    greatest,
    lag,
    least,
    lit,
    min_by,
    product,
    struct,
    trunc,
    try_divide,
    when,
)

from foliolake.functions.aggregates import total
from foliolake.functions.growth import solve_growth_factor
from foliolake.operators.daily import (
    ACCOUNT_DAY_KEY,
    account_history_window,
    aggregate_daily_positions,
)
from foliolake.operators.transitions import compute_daily_transitions


def compute_daily_value(snapshots: DataFrame) -> DataFrame:
    """Compute each account's daily value, cost, profit and value change since its previous day."""
    measures = ["current_value", "total_cost", "unrealized_profit_loss", "fx_impact"]
    value = col("current_value")
    return (
        aggregate_daily_positions(snapshots, measures)
        .groupBy(*ACCOUNT_DAY_KEY)
        .agg(
            count("*").alias("positions"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .withColumns(
            {
                "unrealized_profit_loss_pct": try_divide(
                    "unrealized_profit_loss", "total_cost"
                ),
                "value_change": value - lag(value).over(account_history_window()),
            }
        )
    )


def compute_time_weighted_returns(snapshots: DataFrame) -> DataFrame:
    """Compute each account's daily price return and compounded growth index.

    Positions are weighted by their previous value. Returns depend only on prices, so purchases and
    sales do not affect them. They are not adjusted for splits or exchange rates.
    """
    price_before, price_after = _get_before_after_columns("current_price")
    value_before = col("current_value_before")
    weight = when(
        (price_before > 0) & (value_before > 0) & price_after.isNotNull(), value_before
    )
    mean_return = F.sum(
        weight * try_divide(price_after - price_before, price_before)
    ) / F.sum(weight)
    growth = 1 + coalesce("daily_return_pct", lit(0.0))
    return (
        compute_daily_transitions(snapshots, ["current_price", "current_value"])
        .groupBy(*ACCOUNT_DAY_KEY)
        .agg(count(weight).alias("contributors"), mean_return.alias("daily_return_pct"))
        .withColumn("growth_index", product(growth).over(account_history_window()))
    )


def compute_money_weighted_returns(snapshots: DataFrame) -> DataFrame:
    """Solve for the constant daily growth that compounds each account's deposits to final wealth.

    The first day's value and every later increase in cost count as deposits. A decrease in cost
    converts the same fraction of the position's previous value to cash, which earns no return.
    """
    measures = ["total_cost", "current_value"]
    cost0, cost1 = (
        greatest(cost, lit(0.0)) for cost in _get_before_after_columns("total_cost")
    )
    value0, value1 = (
        greatest(value, lit(0.0))
        for value in _get_before_after_columns("current_value")
    )
    deposit_amount = when(col("is_first"), value1).when(cost1 > cost0, cost1 - cost0)
    daily_flows = (
        compute_daily_transitions(snapshots, measures)
        .groupBy(*ACCOUNT_DAY_KEY)
        .agg(
            total(deposit_amount).alias("amount"),
            total(when(cost1 < cost0, value0 * (cost0 - cost1) / cost0)).alias("cash"),
            F.sum(value1).alias("value"),
        )
    )
    last_day = F.max("ingested_date").over(Window.partitionBy("account_id"))
    deposit = when(col("amount") > 0, struct("amount", "age"))
    return (
        daily_flows.withColumn("age", datediff(last_day, "ingested_date"))
        .groupBy("account_id")
        .agg(
            F.sum("amount").alias("deposits"),
            (min_by("value", "age") + F.sum("cash")).alias("final_wealth"),
            collect_list(deposit).alias("flows"),
        )
        .withColumn(
            "daily_growth", solve_growth_factor(col("flows"), col("final_wealth"))
        )
        .drop("flows")
    )


def decompose_value_changes(snapshots: DataFrame) -> DataFrame:
    """Decompose each account's value change since its previous day into six additive components.

    A position held on both days contributes a price effect, a trade effect and a residual FX
    effect. If its value, price or quantity is not positive, its entire change is unexplained.
    """
    measures = ["current_value", "current_price", "quantity"]
    (v0, v1), (p0, p1), (q0, q1) = map(_get_before_after_columns, measures)
    is_explained = least(v0, v1, p0, p1, q0, q1) > 0
    price_effect = when(is_explained, v0 * (try_divide(p1, p0) - 1))
    trade_effect = when(is_explained, v1 * (1 - try_divide(q0, q1)))
    components = {
        "value_change": v1 - v0,
        "price_effect": price_effect,
        "fx_effect": v1 - v0 - price_effect - trade_effect,
        "trade_effect": trade_effect,
        "opened": when(~col("held_before"), v1),
        "closed": when(~col("held_after"), -v0),
        "unexplained": when(
            col("held_before") & col("held_after") & ~is_explained, v1 - v0
        ),
    }
    return (
        compute_daily_transitions(snapshots, measures)
        .filter("NOT is_first")
        .fillna(0.0)
        .groupBy(*ACCOUNT_DAY_KEY)
        .agg(*(total(component).alias(name) for name, component in components.items()))
    )


def compute_monthly_realized_gains(snapshots: DataFrame) -> DataFrame:
    """Compute realized gains and losses per account and month, using average cost.

    Sales are inferred from decreases in quantity. Snapshots contain no sale prices, so each sale
    realizes a pro rata share of the last unrealized profit or loss recorded before it.
    """
    qty_before = col("quantity_before")
    qty_after = when(col("held_after"), col("quantity_after")).otherwise(0.0)
    sold_fraction = 1 - try_divide(qty_after, qty_before)
    cost = sold_fraction * col("total_cost_before")
    pnl = sold_fraction * col("unrealized_profit_loss_before")
    return (
        compute_daily_transitions(
            snapshots, ["quantity", "total_cost", "unrealized_profit_loss"]
        )
        .filter(
            (qty_before > 0)
            & (qty_after < qty_before)
            & cost.isNotNull()
            & pnl.isNotNull()
        )
        .groupBy("account_id", trunc("ingested_date", "month").alias("month_start"))
        .agg(
            count("*").alias("sale_count"),
            F.sum(cost).alias("cost_sold"),
            total(when(pnl > 0, pnl)).alias("gains"),
            total(when(pnl < 0, pnl)).alias("losses"),
        )
    )


def _get_before_after_columns(measure: str) -> tuple[Column, Column]:
    return col(f"{measure}_before"), col(f"{measure}_after")
