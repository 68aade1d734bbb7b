"""Data quality checks on silver snapshots: consistency rules and price outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    try_divide,
)

from foliolake.functions.dates import utc_day
from foliolake.operators.daily import ACCOUNT_DAY_KEY
from foliolake.operators.distribution import broadcast_if_small, skew_safe_join
from foliolake.operators.prices import TICKER_DAY_KEY
from foliolake.operators.quantiles import exact_quantiles
from foliolake.schemas import MONEY_TOLERANCE, SHARE_TOLERANCE
from foliolake.sources.scratch import materialize


def compute_consistency_scores(snapshots: DataFrame) -> DataFrame:
    """Count checked rows, violations and affected accounts per day and rule.

    - ``profit``: profit equals value minus cost.
    - ``shares``: quantity equals the shares held directly plus those in pies.
    - ``fx``: FX impact is present if and only if the asset is in a foreign currency.
    - ``stamp``: the ingestion timestamp falls on its partition date.

    Each rule skips rows that are missing a value it needs.
    """
    profit_diff = expr("unrealized_profit_loss - (current_value - total_cost)")
    quantity_diff = expr(
        "quantity - (quantity_available_for_trading + quantity_in_pies)"
    )
    violation_conditions = {
        "profit": F.abs(profit_diff) > MONEY_TOLERANCE,
        "shares": F.abs(quantity_diff) > SHARE_TOLERANCE,
        "fx": (col("asset_currency") == "EUR") != col("fx_impact").isNull(),
        "stamp": utc_day("ingested_timestamp") != col("ingested_date"),
    }
    rule_counts = (
        struct(
            lit(rule).alias("rule"),
            count(is_violated).alias("checked"),
            count_if(is_violated).alias("violations"),
        )
        for rule, is_violated in violation_conditions.items()
    )
    return (
        snapshots.groupBy(*ACCOUNT_DAY_KEY)
        .agg(array(*rule_counts).alias("rules"))
        .select("ingested_date", inline("rules"))
        .groupBy("ingested_date", "rule")
        .agg(
            F.sum("checked").alias("checked"),
            F.sum("violations").alias("violations"),
            count_if(col("violations") > 0).alias("accounts"),
        )
        .withColumn("violation_rate", try_divide("violations", "checked"))
    )


def find_price_outliers(
    snapshots: DataFrame, factor: float = 20.0, min_rows: int = 3
) -> DataFrame:
    """Find prices more than ``factor`` times above or below the ticker's daily median.

    The median lies between the minimum and maximum, so outliers can only occur on days when their
    ratio exceeds ``factor``. A cheap aggregation finds those days, and medians are computed only
    for them.
    """
    price = col("current_price")
    prices = snapshots.filter("ticker IS NOT NULL AND current_price > 0").select(
        "account_id", *TICKER_DAY_KEY, price
    )
    candidate_days = (
        prices.groupBy(*TICKER_DAY_KEY)
        .agg(
            count("*").alias("size"),
            F.min(price).alias("low"),
            F.max(price).alias("high"),
        )
        .filter(col("size") >= min_rows)
        .filter(
            (col("high") > col("low") * factor) | (col("low") < col("high") / factor)
        )
    )
    candidate_days = broadcast_if_small(candidate_days.select(*TICKER_DAY_KEY))
    candidates = materialize(
        skew_safe_join(prices, candidate_days, TICKER_DAY_KEY, "left_semi")
    )
    medians = exact_quantiles(
        candidates, TICKER_DAY_KEY, "current_price", {"median_price": 0.5}
    )

    median = col("median_price")
    price_counts = candidates.groupBy(*candidates.columns).agg(
        count("*").alias("row_count")
    )
    return (
        skew_safe_join(price_counts, medians, TICKER_DAY_KEY)
        .filter((price > median * factor) | (price < median / factor))
        .select(
            *candidates.columns, median, (price / median).alias("ratio"), "row_count"
        )
    )
