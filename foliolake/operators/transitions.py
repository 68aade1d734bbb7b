"""Change detection between an account's consecutive observations.

Snapshots contain only current holdings, so a sale appears only as a position missing from the
account's next observation. A timeline links each observation to the next.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    explode,
    lag,
    lead,
    lit,
    row_number,
    when,
)

from foliolake.operators.daily import (
    ACCOUNT_DAY_KEY,
    POSITION_KEY,
    aggregate_daily_positions,
    drop_null_tickers,
)
from foliolake.operators.distribution import skew_safe_join
from foliolake.operators.timeline import with_neighbours


def build_day_timeline(snapshots: DataFrame) -> DataFrame:
    """Return one row per account and day with at least one non-null ticker.

    ``following`` is the next such day, and ``remaining`` counts them from this one through the last.
    """
    newest_first = Window.partitionBy("account_id").orderBy(desc("ingested_date"))
    return (
        drop_null_tickers(snapshots)
        .select(*ACCOUNT_DAY_KEY)
        .distinct()
        .select(
            "*",
            lag("ingested_date").over(newest_first).alias("following"),
            lead("ingested_date").over(newest_first).isNull().alias("is_first"),
            row_number().over(newest_first).alias("remaining"),
        )
    )


def build_snapshot_timeline(snapshot_times: DataFrame) -> DataFrame:
    """Build a timeline from distinct pairs of ``account_id`` and ``ingested_timestamp``."""
    timeline = with_neighbours(
        snapshot_times, ["account_id"], "ingested_timestamp", "ingested_timestamp"
    )
    return timeline.withColumn("is_first", col("previous").isNull()).drop("previous")


def transitions(
    holdings: DataFrame, timeline: DataFrame, time_col: str, measures: Sequence[str]
) -> DataFrame:
    """Return one row per observation and position held in that observation or the previous one.

    ``held_before`` and ``held_after`` flag which of the two contain the position. Each measure is
    returned as ``NAME_before`` and ``NAME_after``, using the maximum non-null value for duplicate
    tickers. Every row is replicated to its own observation and the next, then paired by an
    aggregation, which avoids sorting the series.
    """
    is_after = col("is_after")
    side_conditions = {"before": ~is_after, "after": is_after}
    return (
        skew_safe_join(holdings, timeline, ["account_id", time_col])
        .withColumn("is_after", explode(lit([True, False])))
        .withColumn(time_col, when(is_after, col(time_col)).otherwise(col("following")))
        .filter(col(time_col).isNotNull())
        .groupBy(*POSITION_KEY, time_col)
        .agg(
            bool_or(is_after & col("is_first")).alias("is_first"),
            F.max(col("remaining") - side_conditions["before"].cast("int")).alias(
                "remaining"
            ),
            *(
                bool_or(condition).alias(f"held_{side}")
                for side, condition in side_conditions.items()
            ),
            *(
                F.max(when(condition, col(measure))).alias(f"{measure}_{side}")
                for measure in measures
                for side, condition in side_conditions.items()
            ),
        )
    )


def compute_daily_transitions(
    snapshots: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Compute ``transitions`` between the closes of each account's consecutive observed days."""
    daily_closes = aggregate_daily_positions(snapshots, measures)
    return transitions(
        daily_closes, build_day_timeline(snapshots), "ingested_date", measures
    )
