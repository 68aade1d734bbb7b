"""Build the daily gold star schema from the silver layer."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, date_add, explode, lit

from foliolake.days import DayRange, get_date_range
from foliolake.jobs import dimensions
from foliolake.jobs.runs import Run, StepListener, ignore_step
from foliolake.operators.calendar import build_date_range
from foliolake.operators.daily import ACCOUNT_DAY_KEY
from foliolake.operators.distribution import (
    broadcast_if_small,
    skew_safe_join,
    repartition_for_write,
)
from foliolake.operators.facts import build_facts_for_days, build_position_facts
from foliolake.sources.inputs import create_empty_df
from foliolake.sources.lake import FACT_TABLE, Lake
from foliolake.sources.scratch import cached

logger = logging.getLogger(__name__)

# Every task holds facts for every loaded day. Up to this many days, writing one file per task
# per day is cheaper than a shuffle.
_SMALL_LOAD_DAYS = 3


@dataclass(frozen=True)
class GoldReport:
    """Gold load summary: date range, whether snapshots were found, and unmapped ticker count."""

    days: DayRange
    found_snapshots: bool
    unmapped_tickers: int = 0


def load_gold(
    lake: Lake,
    mapping: DataFrame,
    today: date,
    start: date | None = None,
    end: date | None = None,
    *,
    snapshots: DataFrame | None = None,
    bridge_gaps: bool = True,
    on_step: StepListener = ignore_step,
) -> GoldReport:
    """Load gold incrementally from its watermark, or backfill from ``start`` through ``end``.

    Reads only those days plus a one-day lookback, from ``snapshots`` if given or else from silver.
    Runs the ``dimensions`` step, then ``facts``, and advances the watermark last, so readers never
    see a fact without its dimension rows and a rerun recovers from a failure at any point. The run
    is a no-op if there are no snapshots. See ``build_position_facts`` for ``bridge_gaps``.
    """
    run = Run.plan(lake.gold_watermark, today, start, end)
    if snapshots is None:
        snapshots = lake.silver.read(run.days.with_lookback())
    window_snapshots = snapshots.filter(run.days.covers())
    if not run.days or window_snapshots.isEmpty():
        logger.info("Gold, %s: no snapshots", run.days)
        return GoldReport(run.days, found_snapshots=False)

    unmapped_count = dimensions.update_dimensions(
        lake, mapping, window_snapshots, build_date_range(lake.spark, run.days)
    )
    on_step("dimensions")

    facts = build_facts_for_days(snapshots, run.days, bridge_gaps)
    _replace_facts(
        lake, facts.withColumn("window_start", lit(run.days.start)), run.days, today
    )
    on_step("facts")

    run.commit()
    logger.info("Gold, %s: loaded", run.days)
    return GoldReport(run.days, found_snapshots=True, unmapped_tickers=unmapped_count)


def restate_accounts(
    lake: Lake, mapping: DataFrame, changed_keys: DataFrame, today: date
) -> None:
    """Recompute facts for each (account, day) in ``changed_keys`` and for the following day.

    Returns are computed without bridging gaps, so a day's facts depend only on that day and the
    previous one, and no other day is affected. Other accounts' snapshots are not aggregated and
    their facts are preserved. The watermark is not updated.
    """

    def expand_keys(*offsets: int) -> DataFrame:
        day = explode(array(*(date_add("ingested_date", offset) for offset in offsets)))
        return changed_keys.select("account_id", day.alias("ingested_date")).distinct()

    required_keys = broadcast_if_small(expand_keys(-1, 0, 1))
    extent = lake.silver.extent_of(required_keys, "account_id")
    if not extent.partitions:
        return
    snapshots = skew_safe_join(
        lake.silver.read_within(extent), required_keys, ACCOUNT_DAY_KEY, "left_semi"
    )
    facts = build_position_facts(snapshots, bridge_gaps=False)
    facts = skew_safe_join(facts, expand_keys(0, 1), ACCOUNT_DAY_KEY, "left_semi")
    audit_columns = {
        "window_start": col("ingested_date"),
        "request_id": lit(None).cast("bigint"),
    }
    merge_facts(lake, facts.withColumns(audit_columns), mapping, today)


def merge_facts(lake: Lake, facts: DataFrame, mapping: DataFrame, today: date) -> None:
    """Update the dimensions, then replace the stored facts for each (account, day) in ``facts``."""
    with cached(facts.withColumn("loaded_on", lit(today))) as facts:
        days = get_date_range(facts)
        if days:
            dimensions.update_dimensions(
                lake, mapping, facts, build_date_range(lake.spark, days)
            )
            lake.facts.merge(facts, ["account_id"])
            lake.register(FACT_TABLE, days)


def import_facts(lake: Lake, facts: DataFrame) -> None:
    """Import externally built facts as is, overwriting the matching date partitions."""
    aligned_facts = create_empty_df(lake.spark, lake.facts.schema).unionByName(
        facts, allowMissingColumns=True
    )
    aligned_facts = repartition_for_write(
        aligned_facts.select(*lake.facts.schema), lake.facts.partition_by
    )
    lake.facts.overwrite(aligned_facts, rebalance=False)
    lake.register(FACT_TABLE, lake.facts.partitions())


def _replace_facts(
    lake: Lake, facts: DataFrame, days: Collection[date], today: date
) -> None:
    audit_columns = {"request_id": lit(None).cast("bigint"), "loaded_on": lit(today)}
    lake.facts.overwrite(
        facts.withColumns(audit_columns), rebalance=len(days) > _SMALL_LOAD_DAYS
    )
    lake.register(FACT_TABLE, days)
