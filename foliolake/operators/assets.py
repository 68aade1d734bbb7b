"""The asset dimension: current mapping entries plus placeholders for unmapped tickers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, row_number, struct, when

from foliolake.operators.distribution import skew_safe_join
from foliolake.schemas import DIM_ASSET_SCHEMA, REJECTED_ENTRY_SCHEMA

UNKNOWN = "Unknown"

# Default attributes for unmapped tickers. Symbol and name stay null.
PLACEHOLDER_DEFAULTS = {
    "sector": UNKNOWN,
    "industry": UNKNOWN,
    "asset_type": UNKNOWN,
    "is_etf": False,
}


def get_mapped_assets(entries: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Deduplicate mapping entries by ticker and any ``per`` columns, keeping the smallest symbol."""
    asset = struct("symbol", "name", "sector", "industry", "asset_type", "is_etf")
    return (
        entries.filter("ticker IS NOT NULL")
        .groupBy(*per, "ticker")
        .agg(F.min(asset).alias("asset"))
        .select(*per, "ticker", "asset.*")
    )


def rejected_entries(entries: DataFrame) -> DataFrame:
    """Return the entries ``get_mapped_assets`` drops, with reason no_ticker or duplicate_ticker."""
    rank = row_number().over(Window.partitionBy("ticker").orderBy("symbol"))
    reason = when(isnull("ticker"), "no_ticker").when(rank > 1, "duplicate_ticker")
    return (
        entries.withColumn("reason", reason)
        .filter("reason IS NOT NULL")
        .select(*REJECTED_ENTRY_SCHEMA)
    )


def reconcile_assets(entries: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return the mapped assets plus a placeholder for each unmapped ticker in ``tickers``."""
    distinct_tickers = tickers.select("ticker").filter("ticker IS NOT NULL").distinct()
    assets = get_mapped_assets(entries).join(distinct_tickers, "ticker", "full")
    return _fill_placeholder_defaults(assets).select(*DIM_ASSET_SCHEMA)


def with_assets(df: DataFrame, entries: DataFrame) -> DataFrame:
    """Join the asset dimension's attributes on ticker, with defaults for unmapped tickers."""
    return _fill_placeholder_defaults(
        skew_safe_join(df, get_mapped_assets(entries), ["ticker"], "left")
    )


def classify(df: DataFrame, entries: DataFrame, *attributes: str) -> DataFrame:
    """Join ``attributes`` on ticker, filling null and unmapped values with placeholder defaults."""
    assets = get_mapped_assets(entries).select("ticker", *attributes)
    defaults = {name: PLACEHOLDER_DEFAULTS[name] for name in attributes}
    return skew_safe_join(df, assets, ["ticker"], "left").fillna(defaults)


def _fill_placeholder_defaults(assets: DataFrame) -> DataFrame:
    is_unmapped = col("symbol").isNull()
    defaults = {
        name: when(is_unmapped, value).otherwise(col(name))
        for name, value in PLACEHOLDER_DEFAULTS.items()
    }
    return assets.withColumns(defaults)
