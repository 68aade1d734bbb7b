"""Star schema joins that denormalize facts for dashboards."""

from pyspark.sql import DataFrame

from foliolake.operators.assets import with_assets
from foliolake.operators.calendar import calendar_columns
from foliolake.operators.distribution import skew_safe_join

DASHBOARD_COLUMNS = (
    *("account_id", "ticker", "ingested_date", "date_id"),
    *("open_price", "close_price", "current_value"),
    *("unrealized_profit_loss_pct", "daily_return_pct"),
    *("symbol", "name", "sector", "industry", "asset_type", "is_etf"),
    *("year", "quarter", "month_name", "day_name", "is_weekend"),
)


def join_dimensions(
    facts: DataFrame, dim_asset: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Left-join facts to the asset and date dimensions without dropping or duplicating rows.

    The asset dimension keeps no history (SCD Type 1), so a corrected mapping applies retroactively.
    """
    return skew_safe_join(
        skew_safe_join(facts, dim_asset, ["ticker"], "left"),
        dim_date,
        ["date_id"],
        "left",
    )


def with_dimensions(facts: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add asset and calendar attributes without stored dimensions or a scan to collect their keys."""
    return with_assets(facts, mapping).withColumns(calendar_columns("ingested_date"))
