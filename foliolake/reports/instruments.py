"""Upkeep of the asset mapping: what it lacks, what corrections moved, which tickers are one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, lit, max_by

from foliolake.functions.aggregates import most_frequent
from foliolake.functions.dates import date_sequence, utc_day
from foliolake.operators.assets import UNKNOWN, classify, get_mapped_assets
from foliolake.operators.components import with_connected_component
from foliolake.operators.daily import aggregate_daily_positions, drop_null_tickers
from foliolake.operators.distribution import skew_safe_join
from foliolake.sources.mapping import get_current_mapping, parse_mapping_entries
from foliolake.sources.scratch import materialize


def find_unmapped_tickers(snapshots: DataFrame, mapping: DataFrame) -> DataFrame:
    """Find held tickers with no mapping, with usage stats and their most frequent name and ISIN."""
    unmapped = materialize(
        drop_null_tickers(snapshots)
        .groupBy("ticker", "account_id", "name", "isin")
        .agg(
            count("*").alias("rows"),
            F.min("ingested_date").alias("first_seen"),
            F.max("ingested_date").alias("last_seen"),
        )
        .join(mapping, "ticker", "left_anti")
    )

    def compute_mode(column: str) -> DataFrame:
        counts = unmapped.groupBy("ticker", column).agg(F.sum("rows").alias("rows"))
        return counts.groupBy("ticker").agg(most_frequent(column, "rows").alias(column))

    ticker_stats = unmapped.groupBy("ticker").agg(
        F.sum("rows").alias("snapshot_rows"),
        count_distinct("account_id").alias("accounts"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return (
        compute_mode("name")
        .join(compute_mode("isin"), "ticker")
        .join(ticker_stats, "ticker")
    )


def compute_restated_value(snapshots: DataFrame, uploads: DataFrame) -> DataFrame:
    """Compute the daily value whose sector differs between the point-in-time and current mappings.

    The two are identical from the current revision's upload date onward, so those days are skipped.
    """
    uploads = uploads.withColumn("upload_day", utc_day("uploaded_at"))
    cutoff_date = lit(uploads.agg(max_by("upload_day", "revision")).first()[0]).cast(
        "date"
    )
    effective_revisions = (
        uploads.groupBy("upload_day")
        .agg(F.max("revision").alias("revision"))
        .withColumn("ingested_date", explode(date_sequence("upload_day", cutoff_date)))
        .groupBy("ingested_date")
        .agg(F.max("revision").alias("revision"))
    )
    entries = parse_mapping_entries(uploads.select("revision", "document"))
    historical_sectors = get_mapped_assets(entries, per=["revision"]).selectExpr(
        "revision", "ticker", "sector AS sector_then"
    )

    daily = aggregate_daily_positions(
        snapshots.filter(col("ingested_date") < cutoff_date), ["current_value"]
    )
    daily = skew_safe_join(daily, effective_revisions, ["ingested_date"], "left")
    daily = skew_safe_join(daily, historical_sectors, ["revision", "ticker"], "left")
    return (
        classify(
            daily.fillna({"sector_then": UNKNOWN}),
            get_current_mapping(uploads),
            "sector",
        )
        .withColumnRenamed("sector", "sector_now")
        .filter("sector_then != sector_now")
        .groupBy("ingested_date", "sector_then", "sector_now")
        .agg(
            count("*").alias("positions"),
            count_distinct("ticker").alias("tickers"),
            count_distinct("account_id").alias("accounts"),
            F.sum("current_value").alias("moved_value"),
        )
    )


def resolve_instruments(snapshots: DataFrame) -> DataFrame:
    """Resolve tickers to instruments using connected components over shared ISINs.

    Each instrument is identified by the smallest ticker in its component. Edges link each ticker
    only to the smallest ticker of the same ISIN, which avoids generating all pairs.
    """
    observations = drop_null_tickers(snapshots).select("ticker", "isin", "account_id")
    observations = materialize(observations.distinct())
    listings = (
        observations.filter("isin IS NOT NULL").select("ticker", "isin").distinct()
    )
    min_tickers = listings.groupBy("isin").agg(F.min("ticker").alias("smallest"))
    edges = skew_safe_join(listings, min_tickers, ["isin"]).select("ticker", "smallest")
    tickers = with_connected_component(
        observations.select("ticker").distinct(), "ticker", edges, "instrument"
    )
    instrument_counts = (
        skew_safe_join(observations, tickers, ["ticker"])
        .groupBy("instrument")
        .agg(
            count_distinct("ticker").alias("tickers"),
            count_distinct("isin").alias("isins"),
            count_distinct("account_id").alias("accounts"),
        )
    )
    return skew_safe_join(tickers, instrument_counts, ["instrument"])
