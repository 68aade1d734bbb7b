"""Maintain current positions. Each snapshot is an account's full state and replaces older ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from foliolake.operators.daily import POSITION_KEY
from foliolake.operators.distribution import skew_safe_join
from foliolake.schemas import CURRENT_POSITION_SCHEMA

MEASURES = [
    name for name, data_type in CURRENT_POSITION_SCHEMA.items() if data_type == "double"
]


def to_current_positions(snapshots: DataFrame) -> DataFrame:
    """Project snapshot rows with a non-null ticker and timestamp to the current position schema."""
    return (
        snapshots.filter("ticker IS NOT NULL AND ingested_timestamp IS NOT NULL")
        .withColumnRenamed("ingested_timestamp", "as_of")
        .select(*CURRENT_POSITION_SCHEMA)
    )


def newest_positions(positions: DataFrame) -> DataFrame:
    """Return each account's positions at its latest ``as_of``.

    Duplicate tickers in that snapshot are merged using the maximum non-null value of each measure.
    """
    latest_timestamps = positions.groupBy("account_id").agg(
        F.max("as_of").alias("as_of")
    )
    return (
        skew_safe_join(
            positions, latest_timestamps, ["account_id", "as_of"], "left_semi"
        )
        .groupBy(*POSITION_KEY, "as_of")
        .agg(*(F.max(name).alias(name) for name in MEASURES))
        .select(*CURRENT_POSITION_SCHEMA)
    )


def compute_merge_actions(target: DataFrame, source: DataFrame) -> DataFrame:
    """Compute each position's action when merging the latest ``source`` snapshots into ``target``.

    If an account is new or its source is strictly newer, its source tickers are ``inserted`` or
    ``updated`` and its remaining tickers are ``deleted``. Otherwise its target rows are ``kept``.
    """
    state = struct(*MEASURES, "as_of")
    joined = target.select(*POSITION_KEY, state.alias("stored")).join(
        source.select(*POSITION_KEY, state.alias("source")), list(POSITION_KEY), "full"
    )
    target_as_of = F.max("stored.as_of")
    source_as_of = F.max("source.as_of")
    accounts = joined.groupBy("account_id").agg(
        coalesce(source_as_of > target_as_of, target_as_of.isNull()).alias(
            "is_replaced"
        )
    )
    action = (
        when(~col("is_replaced"), "kept")
        .when(col("source").isNull(), "deleted")
        .when(col("stored").isNull(), "inserted")
        .otherwise("updated")
    )
    merged_state = coalesce(when(col("is_replaced"), col("source")), "stored")
    return (
        skew_safe_join(joined, accounts, ["account_id"])
        .select(*POSITION_KEY, action.alias("action"), merged_state.alias("result"))
        .filter("result IS NOT NULL")
        .select(*POSITION_KEY, "action", "result.*")
    )
