"""Run the pipeline stages in order. A failed stage raises, so downstream stages do not run."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from foliolake.functions.paths import POSITIONS
from foliolake.jobs.gold import GoldReport, load_gold
from foliolake.jobs.ingest import IngestReport, ingest
from foliolake.jobs.runs import StepListener, ignore_step
from foliolake.jobs.silver import SilverReport, load_silver
from foliolake.sources.lake import Lake


@dataclass(frozen=True)
class WorkflowReport:
    """The report of each stage that ran."""

    silver: SilverReport
    gold: GoldReport
    ingest: IngestReport | None = None


def refresh(
    lake: Lake,
    mapping: DataFrame,
    today: date,
    start: date | None = None,
    end: date | None = None,
    *,
    bridge_gaps: bool = True,
    on_step: StepListener = ignore_step,
) -> WorkflowReport:
    """Load silver, then load gold from the silver table. Each stage uses its own watermark."""
    silver_report = load_silver(lake, today, start, end, on_step=on_step)
    gold_report = load_gold(
        lake, mapping, today, start, end, bridge_gaps=bridge_gaps, on_step=on_step
    )
    return WorkflowReport(silver_report, gold_report)


def ingest_and_refresh(
    lake: Lake,
    responses: DataFrame,
    registry: DataFrame,
    mapping: DataFrame,
    today: date,
    start: date | None = None,
    end: date | None = None,
    *,
    batch: str | None = None,
    bridge_gaps: bool = True,
) -> WorkflowReport:
    """Ingest new responses into bronze, then refresh silver and the gold star schema."""
    route = registry.filter(registry.dataset == POSITIONS).first()
    if route and route.prefix != lake.positions_prefix:
        raise ValueError(
            f"Positions land in {route.prefix}, not in {lake.positions_prefix}"
        )
    ingest_report = ingest(lake, responses, registry, batch)
    refresh_report = refresh(lake, mapping, today, start, end, bridge_gaps=bridge_gaps)
    return WorkflowReport(refresh_report.silver, refresh_report.gold, ingest_report)
