"""Portfolio allocation by position, sector, asset type and currency.

All figures come from daily closes, so each position is counted once per day. Values are already in
the account's currency, so no conversion is applied. Windows are partitioned by account and day,
which limits each partition to one row per listed instrument.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    grouping_id,
    lit,
    min_by,
    percentile_approx,
    row_number,
    trunc,
    try_divide,
    when,
)

from foliolake.functions.aggregates import total
from foliolake.operators.assets import UNKNOWN, classify
from foliolake.operators.daily import (
    ACCOUNT_DAY_KEY,
    POSITION_KEY,
    get_closing_positions,
    aggregate_daily_positions,
)

# Map minor currency units to their major currency, since both represent the same exposure.
MINOR_CURRENCIES = {"GBX": "GBP"}


def rank_holdings(snapshots: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return each account's holdings on its latest day, with sector, weight and rank by value."""
    measures = ["quantity", "current_value", "unrealized_profit_loss"]
    return classify(
        get_closing_positions(snapshots, measures), mapping, "sector"
    ).select(
        *POSITION_KEY,
        "ingested_date",
        "sector",
        *measures,
        _weight().alias("weight"),
        _value_rank().alias("value_rank"),
    )


def compute_sector_weights(snapshots: DataFrame, mapping: DataFrame) -> DataFrame:
    """Compute value, profit, ETF value and portfolio weight per account, day and sector."""
    daily = aggregate_daily_positions(
        snapshots, ["current_value", "unrealized_profit_loss"]
    )
    return (
        classify(daily, mapping, "sector", "is_etf")
        .groupBy(*ACCOUNT_DAY_KEY, "sector")
        .agg(
            count("*").alias("positions"),
            *_totals("current_value", "unrealized_profit_loss"),
            total(when(col("is_etf"), col("current_value"))).alias("etf_value"),
        )
        .withColumn("weight", _weight())
    )


def compute_rollup_totals(snapshots: DataFrame, mapping: DataFrame) -> DataFrame:
    """Roll up daily totals across all accounts by asset type, sector and industry.

    ``depth`` ranges from 0 (the daily grand total) to 3 (industry level).
    """
    levels = ["asset_type", "sector", "industry"]
    measures = ["current_value", "total_cost"]
    daily = classify(aggregate_daily_positions(snapshots, measures), mapping, *levels)
    grouping_sets = [
        ["ingested_date", *levels[:depth]] for depth in range(len(levels) + 1)
    ]
    return (
        daily.groupingSets(grouping_sets, "ingested_date", *levels)
        .agg(
            (len(levels) - bit_count(grouping_id())).alias("depth"),
            count("*").alias("positions"),
            count_distinct("account_id").alias("accounts"),
            *_totals(*measures),
        )
        .fillna("All", levels)
        .select("ingested_date", "depth", *levels, "positions", "accounts", *measures)
    )


def compute_currency_exposure(snapshots: DataFrame) -> DataFrame:
    """Compute value, profit and FX impact per currency on each account's latest day per month."""
    measures = ["current_value", "unrealized_profit_loss", "fx_impact"]
    month = trunc("ingested_date", "month")
    return (
        get_closing_positions(snapshots, ["asset_currency", *measures], month)
        .withColumn("currency", coalesce("asset_currency", lit(UNKNOWN)))
        .replace(MINOR_CURRENCIES, subset="currency")
        .groupBy(*ACCOUNT_DAY_KEY, "currency")
        .agg(count("*").alias("positions"), *_totals(*measures))
        .withColumn("weight", _weight())
    )


def compute_concentration(snapshots: DataFrame) -> DataFrame:
    """Compute the top position weights and the Herfindahl index per account and day."""
    weight, rank = col("weight"), col("rank")
    return (
        aggregate_daily_positions(snapshots, ["current_value"])
        .filter("current_value > 0")
        .withColumns({"rank": _value_rank(), "weight": _weight()})
        .groupBy(*ACCOUNT_DAY_KEY)
        .agg(
            count("*").alias("positions"),
            min_by("ticker", rank).alias("top_ticker"),
            F.max(weight).alias("top_weight"),
            F.sum(when(rank <= 5, weight)).alias("top_five_weight"),
            F.sum(weight * weight).alias("herfindahl"),
        )
    )


def compute_profit_quantiles(
    snapshots: DataFrame, mapping: DataFrame, accuracy: int = 500
) -> DataFrame:
    """Compute approximate quantiles of the profit-to-cost ratio per day and sector.

    The rank error is at most ``n / accuracy``.
    """
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    ratios = (
        aggregate_daily_positions(snapshots, ["unrealized_profit_loss", "total_cost"])
        .withColumn("ratio", try_divide("unrealized_profit_loss", "total_cost"))
        .filter("ratio IS NOT NULL")
    )
    return (
        classify(ratios, mapping, "sector")
        .groupBy("ingested_date", "sector")
        .agg(
            count("*").alias("positions"),
            percentile_approx("ratio", list(quantiles.values()), accuracy).alias(
                "quantiles"
            ),
        )
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(quantiles)}
        )
        .drop("quantiles")
    )


def _totals(*measures: str) -> list[Column]:
    return [total(name).alias(name) for name in measures]


def _weight() -> Column:
    account_total = F.sum("current_value").over(Window.partitionBy(*ACCOUNT_DAY_KEY))
    return try_divide("current_value", account_total)


def _value_rank() -> Column:
    account_day_window = Window.partitionBy(*ACCOUNT_DAY_KEY)
    return row_number().over(
        account_day_window.orderBy(desc_nulls_last("current_value"), "ticker")
    )
