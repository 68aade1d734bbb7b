"""Reconcile gold facts against silver and repair mismatches."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from foliolake.concurrency import run_concurrently
from foliolake.days import DayRange, get_date_range
from foliolake.jobs import dimensions
from foliolake.operators.calendar import build_date_range
from foliolake.operators.daily import POSITION_KEY
from foliolake.operators.facts import build_position_facts
from foliolake.reports.gold_quality import (
    FACT_KEY,
    audit_facts_by_day,
    compare_facts,
    copartition_by_position,
)
from foliolake.sources.lake import FACT_TABLE, Lake
from foliolake.sources.scratch import materialize


@dataclass(frozen=True)
class RepairReport:
    """The repaired days and the number of facts inserted, replaced and deleted."""

    stale_days: list[date]
    inserted: int
    replaced: int
    deleted: int


def audit_gold(
    lake: Lake, since: date = date.min, *, bridge_gaps: bool = True
) -> DataFrame:
    """Run ``audit_facts_by_day`` from ``since`` onward. Earlier facts are assumed correct."""
    silver, facts, prior_facts = _read_audit_inputs(lake, since)
    assets = lake.dim_asset.read()
    calendar = lake.dim_date.read()
    return audit_facts_by_day(silver, facts, assets, calendar, bridge_gaps, prior_facts)


def repair_gold(
    lake: Lake,
    mapping: DataFrame,
    today: date,
    since: date = date.min,
    *,
    bridge_gaps: bool = True,
) -> RepairReport:
    """Repair facts from ``since`` onward to match a full reload, archiving the removed rows.

    Returns are also compared, so correcting a close also corrects the position's next fact,
    regardless of the gap. Both dimensions are updated first. The rows to remove are then archived
    and the actions logged before the affected partitions are rewritten. Silver and the watermarks
    are not modified.
    """
    silver, facts, prior_facts = _read_audit_inputs(lake, since)
    action = expr(
        "decode(status, 'missing', 'inserted', 'orphaned', 'deleted', 'replaced')"
    )
    snapshots, facts = copartition_by_position(silver, facts)
    mismatches = materialize(
        compare_facts(
            build_position_facts(snapshots, bridge_gaps, prior_facts),
            facts,
            every_copy=True,
        )
        .filter("status != 'matching'")
        .withColumns({"action": action, "rows_before": col("stored_rows")})
        .drop("status", "stored_rows")
    )
    repairs = mismatches.filter("copy = 1")
    rows_to_remove = mismatches.filter("stored IS NOT NULL").select("stored.*")
    if days := get_date_range(silver):
        dimensions.update_dimensions(
            lake, mapping, silver, build_date_range(lake.spark, days)
        )

    action_counts = repairs.groupBy("ingested_date", "action").count().collect()
    stale_days = sorted({row.ingested_date for row in action_counts})
    if stale_days:
        _write_audit_trail(lake, repairs, rows_to_remove, stale_days, today)
        lake.facts.merge(
            _build_change_log(repairs, today),
            POSITION_KEY,
            keep=col("action") != "deleted",
        )
        lake.register(FACT_TABLE, stale_days)

    def count_repairs(action: str) -> int:
        return sum(row["count"] for row in action_counts if row.action == action)

    return RepairReport(
        stale_days,
        count_repairs("inserted"),
        count_repairs("replaced"),
        count_repairs("deleted"),
    )


def _read_audit_inputs(
    lake: Lake, since: date
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read silver and the facts from ``since`` onward, plus all earlier facts."""
    days = DayRange(since, date.max)
    prior_facts = lake.facts.read(
        {day for day in lake.facts.partitions() if day not in days}
    )
    return lake.silver.read(days), lake.facts.read(days), prior_facts


def _write_audit_trail(
    lake: Lake,
    repairs: DataFrame,
    rows_to_remove: DataFrame,
    days: list[date],
    today: date,
) -> None:
    """Archive the rows to remove and log the repair actions. Same-day retries are idempotent."""
    keys = [*POSITION_KEY, "ingested_date", "repaired_on"]
    audit_columns = {"repaired_on": lit(today)}
    archived_rows = lake.removed_facts.read(days)
    rows_to_archive = (
        rows_to_remove.withColumns(audit_columns)
        .select(*archived_rows.columns)
        .exceptAll(archived_rows)
    )
    run_concurrently(
        lake.spark,
        lambda: lake.removed_facts.append(rows_to_archive),
        lambda: lake.fact_repairs.insert_missing(
            repairs.withColumns(audit_columns), [*keys, "action"]
        ),
    )


def _build_change_log(repairs: DataFrame, today: date) -> DataFrame:
    value_columns = [
        name
        for name in repairs.schema["expected"].dataType.names
        if name not in FACT_KEY
    ]
    return repairs.select(
        *FACT_KEY,
        *(f"expected.{name}" for name in value_columns),
        "action",
        lit(None).cast("date").alias("window_start"),
        lit(None).cast("bigint").alias("request_id"),
        lit(today).alias("loaded_on"),
    )
