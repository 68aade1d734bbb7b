"""Data quality checks for the stored gold star schema."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    first,
    isnull,
    row_number,
    struct,
    when,
    zeroifnull,
)

from foliolake.functions.columns import prevent_inlining
from foliolake.operators.daily import POSITION_KEY
from foliolake.operators.distribution import estimate_sort_partitions
from foliolake.operators.facts import build_position_facts
from foliolake.operators.star import join_dimensions
from foliolake.schemas import FACT_SCHEMA

FACT_KEY = ("ingested_date", *POSITION_KEY)
_FLOAT_TOLERANCE = 1e-9


def copartition_by_position(
    silver: DataFrame, facts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Co-partition both tables by position key.

    Daily close aggregation, previous-close lookups and ``compare_facts`` then need no further
    shuffle.
    """
    num_partitions = max(
        estimate_sort_partitions(silver), estimate_sort_partitions(facts)
    )
    return silver.repartition(num_partitions, *POSITION_KEY), facts.repartition(
        num_partitions, *POSITION_KEY
    )


def compare_facts(
    expected: DataFrame, stored: DataFrame, *, every_copy: bool = False
) -> DataFrame:
    """Return the ``status`` and ``expected`` fact for each position and day in either input.

    The status is ``missing`` if no row is stored, ``orphaned`` if none is expected, ``doubled`` if
    ``stored_rows`` exceeds one, ``stale`` if any value differs beyond the float tolerance, and
    ``matching`` otherwise. With ``every_copy``, a duplicated fact is returned once per ``stored``
    row, numbered by ``copy``.
    """
    stored_structs = stored.select(*FACT_KEY, struct(*stored.columns).alias("stored"))
    expected_structs = expected.select(
        *FACT_KEY, struct(*expected.columns).alias("expected")
    )
    status = (
        when(isnull("stored"), "missing")
        .when(isnull("expected"), "orphaned")
        .when(col("stored_rows") > 1, "doubled")
        .when(reduce(operator.and_, map(_column_matches, FACT_SCHEMA)), "matching")
        .otherwise("stale")
    )
    # Use a union and a window: a join would shuffle both sides on the full join key, even if they
    # are already partitioned by position.
    stored_first_window = Window.partitionBy(*POSITION_KEY, "ingested_date").orderBy(
        "is_expected"
    )
    fact_window = stored_first_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        expected_structs.unionByName(stored_structs, allowMissingColumns=True)
        .withColumn("is_expected", isnull("stored"))
        .select(
            *FACT_KEY,
            first("expected", ignorenulls=True).over(fact_window).alias("expected"),
            count("stored").over(fact_window).alias("stored_rows"),
            "stored",
            row_number().over(stored_first_window).alias("copy"),
        )
        .filter("copy = 1 OR stored IS NOT NULL" if every_copy else "copy = 1")
        .withColumn("status", prevent_inlining(status))
    )


def audit_facts_by_day(
    silver: DataFrame,
    facts: DataFrame,
    dim_asset: DataFrame,
    dim_date: DataFrame,
    bridge_gaps: bool = True,
    earlier_facts: DataFrame | None = None,
) -> DataFrame:
    """Count discrepancies per day between the stored facts and a full rebuild from silver.

    A silver backfill or a dead-letter replay does not rewind the gold watermark, so gold can
    silently become stale. Counts use the statuses from ``compare_facts``. A fact also counts as
    ``doubled`` if a dimension join fans out, and as ``orphaned`` if a dimension lacks its key.
    ``needs_backfill`` flags days with any discrepancy. ``bridge_gaps`` and ``earlier_facts`` are
    passed to ``build_position_facts``.
    """
    silver, facts = copartition_by_position(silver, facts)
    compared = compare_facts(
        build_position_facts(silver, bridge_gaps, earlier_facts), facts
    )
    joined = join_dimensions(
        compared.select(*FACT_KEY, "status", "stored_rows", "stored.date_id"),
        dim_asset.groupBy("ticker").agg(count("*").alias("assets")),
        dim_date.groupBy("date_id").agg(count("*").alias("dates")),
    )
    status = col("status")
    is_stored = col("stored_rows") > 0
    match_count = when(is_stored, zeroifnull(col("assets") * col("dates")))
    return (
        joined.groupBy("ingested_date")
        .agg(
            F.sum("stored_rows").alias("facts"),
            count_if(status == "missing").alias("missing"),
            count_if(status == "stale").alias("stale"),
            count_if((status == "doubled") | (match_count > 1)).alias("doubled"),
            count_if((status == "orphaned") | (match_count == 0)).alias("orphaned"),
        )
        .withColumn("needs_backfill", expr("missing + stale + doubled + orphaned > 0"))
    )


def _column_matches(name: str) -> Column:
    stored = col("stored")[name]
    expected = col("expected")[name]
    is_close = (
        F.abs(stored - expected) <= _FLOAT_TOLERANCE
        if FACT_SCHEMA[name] == "double"
        else False
    )
    return stored.eqNullSafe(expected) | is_close
