"""Approximate distinct holder counts per ticker using mergeable HyperLogLog sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    date_sub,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    weekday,
)

from foliolake.operators.daily import drop_null_tickers

# 2 ** 13 registers: at most about 4 KB per sketch, and a standard error of about 1.2%.
_LOG_REGISTERS = 13


def holder_sketches(snapshots: DataFrame) -> DataFrame:
    """Return the exact snapshot row count and an HLL sketch of accounts per ticker and day."""
    return (
        drop_null_tickers(snapshots)
        .groupBy("ingested_date", "ticker")
        .agg(
            count("*").alias("snapshot_rows"),
            hll_sketch_agg("account_id", _LOG_REGISTERS).alias("sketch"),
        )
    )


def estimate_holders_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct holders per ticker and ``period`` (a week's Monday date, or ``all``)."""
    week_start = date_sub("ingested_date", weekday("ingested_date")).cast("string")
    return (
        sketches.withColumn("period", explode(array(week_start, lit("all"))))
        .groupBy("ticker", "period")
        .agg(
            F.sum("snapshot_rows").alias("snapshot_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("holders"),
        )
    )
