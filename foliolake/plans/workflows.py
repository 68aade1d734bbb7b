"""End-to-end workflows that run multiple pipeline stages."""

from contextlib import suppress
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from foliolake.concurrency import run_concurrently
from foliolake.days import ONE_DAY
from foliolake.functions.dates import utc_day
from foliolake.functions.paths import POSITIONS
from foliolake.jobs import workflow
from foliolake.jobs.dead_letters import replay_dead_letters
from foliolake.jobs.dimensions import import_calendar
from foliolake.jobs.gold import import_facts, load_gold
from foliolake.jobs.ingest import import_dead_letters, import_files
from foliolake.jobs.repair import repair_gold
from foliolake.jobs.runs import RunStopped, stop_after
from foliolake.jobs.silver import import_history, load_silver
from foliolake.operators.assets import reconcile_assets
from foliolake.operators.calendar import build_calendar_rows, build_date_range
from foliolake.operators.star import join_dimensions
from foliolake.plans.staging import (
    get_folder_days,
    get_day_range,
    create_lake_with_positions,
    get_bronze_day_range,
    parse_current_mapping,
    init_watermarks_before,
)
from foliolake.reports.deliveries import reconcile_row_counts
from foliolake.reports.gold_quality import FACT_KEY, audit_facts_by_day
from foliolake.schemas import FACT_SCHEMA
from foliolake.sources.inputs import Inputs
from foliolake.sources.lake import (
    ASSET_TABLE,
    CALENDAR_TABLE,
    FACT_TABLE,
    SILVER_TABLE,
    Lake,
)
from foliolake.sources.scratch import materialize
from foliolake.streaming.loads import start_silver
from foliolake.streaming.replay import deliveries_by_day, replay


def refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files into the existing silver history, build gold from it, and return the facts."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    days, mapping, *_ = run_concurrently(
        spark,
        lambda: get_day_range(
            get_folder_days(inputs).union(inputs.snapshots.select("ingested_date"))
        ),
        lambda: parse_current_mapping(inputs),
        lambda: import_files(lake, inputs.files, [POSITIONS]),
        lambda: import_history(lake, inputs.snapshots),
        lambda: import_calendar(lake, inputs.calendar),
    )
    init_watermarks_before(lake, days.start)

    workflow.refresh(lake, mapping, today=days.end)
    return lake.facts.read().select(*FACT_SCHEMA)


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: interrupt the workflow after each step, then run it to completion.

    Each attempt resumes from persisted state only. The facts match those of an uninterrupted run.
    """
    inputs = Inputs(spark, data_dir)
    lake = create_lake_with_positions(inputs)
    mapping = parse_current_mapping(inputs)
    days = get_bronze_day_range(lake)
    init_watermarks_before(lake, days.start)

    for step in ("silver", "dimensions", "facts"):
        with suppress(RunStopped):
            workflow.refresh(lake, mapping, today=days.end, on_step=stop_after(step))
    workflow.refresh(lake, mapping, today=days.end)
    return lake.facts.read().select(
        *FACT_SCHEMA,
        "snapshot_rows",
        lit(lake.silver_watermark.read()).alias("silver_watermark"),
        lit(lake.gold_watermark.read()).alias("gold_watermark"),
    )


def responses_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run responses and landed files through all three stages and return facts with sectors."""
    inputs = Inputs(spark, data_dir)
    prefix = inputs.prefixes().get(POSITIONS, Lake.positions_prefix)
    lake = create_lake_with_positions(inputs, positions_prefix=prefix)
    days = get_day_range(
        get_folder_days(inputs).union(inputs.responses.select(utc_day("fetched_at")))
    )

    workflow.ingest_and_refresh(
        lake,
        inputs.responses,
        inputs.registry,
        parse_current_mapping(inputs),
        days.end,
        start=days.start,
    )
    enriched_facts = join_dimensions(
        lake.facts.read(), lake.dim_asset.read(), lake.dim_date.read()
    )
    return enriched_facts.select(*FACT_SCHEMA, "sector")


def gold_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit gold against silver, counting missing, stale, duplicate and orphaned facts per day."""
    inputs = Inputs(spark, data_dir)
    dim_asset = reconcile_assets(parse_current_mapping(inputs), inputs.snapshots)
    dim_date = build_calendar_rows(
        build_date_range(spark, get_day_range(inputs.snapshots))
    )
    return audit_facts_by_day(inputs.snapshots, inputs.facts, dim_asset, dim_date)


def gold_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair stored facts in place and return each with its repair action, including deletions."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    days, mapping, *_ = run_concurrently(
        spark,
        lambda: get_day_range(inputs.snapshots),
        lambda: parse_current_mapping(inputs),
        lambda: import_history(lake, inputs.snapshots),
        lambda: import_facts(lake, inputs.facts),
        lambda: import_calendar(lake, inputs.calendar),
    )
    repair_gold(lake, mapping, today=days.end)
    facts = lake.facts.read().join(lake.fact_repairs.read(), list(FACT_KEY), "full")
    return facts.select(*FACT_SCHEMA, "action", "rows_before").fillna(
        {"action": "kept", "rows_before": 1}
    )


def stream_cutover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut over from batch to streaming, reconciling bronze and silver counts after each step.

    Runs two overlapping batch imports, then streams all files, replays the dead letters and
    reloads from bronze. Each step relies on persisted state only.
    """
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    today = get_day_range(get_folder_days(inputs)).end
    landed_date = utc_day("landed_at")
    reload_silver = partial(load_silver, lake, today, date.min, date.max)

    def run_batch_import(days_ago: int) -> None:
        import_files(
            lake,
            inputs.files.filter(landed_date <= today - days_ago * ONE_DAY),
            [POSITIONS],
        )
        reload_silver()

    def run_stream() -> None:
        replay(
            deliveries_by_day(inputs.files, landed_date), partial(start_silver, lake)
        )

    def restore_dead_letters() -> None:
        import_dead_letters(lake, inputs.files, [POSITIONS])
        replay_dead_letters(lake, today)

    step_counts = []
    steps = [
        partial(run_batch_import, 4),
        partial(run_batch_import, 2),
        run_stream,
        restore_dead_letters,
        reload_silver,
    ]
    for step_no, step in enumerate(steps, 1):
        step()
        counts = reconcile_row_counts(
            lake.bronze.read(lake.positions_prefix), lake.silver.read()
        )
        step_counts.append(
            materialize(counts.select(lit(step_no).alias("step_no"), "*"))
        )
    return reduce(DataFrame.union, step_counts)


def catalog_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and register the tables, then count rows per partition through the catalog.

    The last day is loaded incrementally, after all earlier days.
    """
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    days = get_day_range(inputs.snapshots)
    mapping = parse_current_mapping(inputs)
    is_last_day = col("ingested_date") == days.end

    import_history(lake, inputs.snapshots.filter(~is_last_day))
    load_gold(lake, mapping, today=days.end - ONE_DAY, start=days.start)
    import_history(lake, inputs.snapshots.filter(is_last_day))
    load_gold(lake, mapping, today=days.end)
    lake.register_all()

    def count_partition_rows(table_name: str) -> DataFrame:
        table = lake.by_name(table_name)
        if "ingested_date" in table.columns:
            counts = table.groupBy(expr("'ingested_date=' || ingested_date")).count()
        else:
            counts = table.select(lit(""), count("*"))
        return counts.select(lit(table_name), "*").toDF(
            "table_name", "partition_name", "row_count"
        )

    table_names = (SILVER_TABLE, FACT_TABLE, ASSET_TABLE, CALENDAR_TABLE)
    return reduce(DataFrame.unionByName, map(count_partition_rows, table_names))
