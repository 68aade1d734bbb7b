"""Gold-layer queries that load the daily facts and the other position tables."""

from datetime import UTC, datetime, time, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from foliolake.concurrency import run_concurrently
from foliolake.days import ONE_DAY, get_date_range
from foliolake.jobs import accounts, dimensions, positions
from foliolake.jobs.gold import load_gold
from foliolake.operators import facts, sketches, star
from foliolake.operators.account_windows import (
    GOLD,
    SILVER,
    compute_load_progress,
    count_rows_per_day,
)
from foliolake.operators.flatten import flatten, silver_rows
from foliolake.operators.lines import is_record, extract_position_lines
from foliolake.plans.staging import (
    get_day_range,
    create_empty_mapping,
    parse_current_mapping,
)
from foliolake.schemas import FACT_SCHEMA
from foliolake.sources.inputs import Inputs
from foliolake.sources.lake import Lake
from foliolake.sources.mapping import get_current_mapping
from foliolake.sources.scratch import cached, materialize


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from all snapshots in one backfill, and return the facts."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    date_range, mapping, _ = run_concurrently(
        spark,
        lambda: get_day_range(inputs.snapshots),
        lambda: parse_current_mapping(inputs),
        lambda: dimensions.import_calendar(lake, inputs.calendar),
    )
    load_gold(
        lake,
        mapping,
        today=date_range.end,
        start=date_range.start,
        snapshots=inputs.snapshots,
    )
    return lake.facts.read().select(*FACT_SCHEMA)


def silver_to_gold_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts after an initial, two catch-up and a next-day load from the gold watermark."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    date_range = get_day_range(inputs.snapshots)
    mapping = parse_current_mapping(inputs)
    start_date = date_range.start
    end_date = date_range.end
    for today in (
        start_date + ONE_DAY,
        end_date - timedelta(weeks=1),
        end_date - ONE_DAY,
        end_date,
    ):
        load_gold(lake, mapping, today, snapshots=inputs.snapshots)
    return lake.facts.read().select(*FACT_SCHEMA, "loaded_on")


def silver_to_gold_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all gold backfill requests, and return each fact with the request that took effect."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    today = get_day_range(inputs.snapshots).end
    accounts.process_backfill_requests(
        lake, inputs.snapshots, inputs.requests, parse_current_mapping(inputs), today
    )
    return lake.facts.read().select(*FACT_SCHEMA, "request_id")


def same_day_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last day's facts after each of three runs: 12:00 UTC, 15:00 UTC and end of day."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    snapshots = inputs.snapshots
    mapping = create_empty_mapping(spark)
    date_range = get_day_range(snapshots)
    today = date_range.end
    load_gold(
        lake,
        mapping,
        today,
        start=date_range.start,
        end=today - ONE_DAY,
        snapshots=snapshots,
    )

    def get_snapshots_before(hour: int) -> DataFrame:
        is_before_cutoff = col("ingested_timestamp") < datetime.combine(
            today, time(hour), UTC
        )
        return snapshots.filter((col("ingested_date") < today) | is_before_cutoff)

    run_results = []
    for run_no, run_snapshots in enumerate(
        [get_snapshots_before(12), get_snapshots_before(15), snapshots], start=1
    ):
        load_gold(lake, mapping, today, snapshots=run_snapshots)
        run_facts = lake.facts.read({today}).select(
            lit(run_no).alias("run_no"), *FACT_SCHEMA
        )
        run_results.append(materialize(run_facts))
    return reduce(DataFrame.unionByName, run_results)


def account_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load gold for every account from its own watermark, and return the facts."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    accounts.upsert_watermarks(lake, inputs.watermarks)
    today = get_day_range(inputs.snapshots).end
    accounts.catch_up(lake, inputs.snapshots, create_empty_mapping(spark), today)
    return lake.facts.read().select(*FACT_SCHEMA, "window_start")


def watermark_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's load window per stage, with its watermark before and after the commit."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    accounts.upsert_watermarks(lake, inputs.watermarks)

    def compute_stage_progress(stage: str, df: DataFrame) -> DataFrame:
        daily_counts = materialize(count_rows_per_day(df))
        date_range = get_date_range(daily_counts)
        today = date_range.end if date_range else None
        return compute_load_progress(
            daily_counts, lake.account_watermarks.read(), stage, today
        )

    silver_progress = compute_stage_progress(
        SILVER, extract_position_lines(inputs.files).filter(is_record(col("line")))
    )
    return accounts.advance_watermarks(
        lake,
        silver_progress.unionByName(compute_stage_progress(GOLD, inputs.snapshots)),
    )


def current_positions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed current positions from the snapshots, upsert the bronze files, and return each action."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    positions.upsert_current_positions(lake, inputs.snapshots)
    with cached(silver_rows(flatten(extract_position_lines(inputs.files)))) as updates:
        actions = positions.upsert_current_positions(lake, updates)
    return actions.select(
        "account_id",
        "ticker",
        "action",
        "quantity",
        "current_price",
        "current_value",
        "as_of",
    )


def position_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each position's history as validity intervals (SCD Type 2), and return it."""
    lake = Lake.scratch(spark)
    positions.rebuild_position_versions(lake, Inputs(spark, data_dir).snapshots)
    return lake.position_versions.read()


def approx_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a holder sketch per ticker and day; estimate weekly and all-time holders from them."""
    lake = Lake.scratch(spark)
    positions.store_holder_sketches(lake, Inputs(spark, data_dir).snapshots)
    return sketches.estimate_holders_by_period(lake.holder_sketches.read())


def fact_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily facts without storing them. Daily returns are computed across date gaps."""
    return facts.build_position_facts(Inputs(spark, data_dir).snapshots).select(
        *FACT_SCHEMA
    )


def fact_positions_consecutive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily facts with consecutive-day returns only, which match across all load modes."""
    return facts.build_position_facts(
        Inputs(spark, data_dir).snapshots, bridge_gaps=False
    ).select(*FACT_SCHEMA)


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each position's open, close and daily return with its asset and calendar attributes."""
    inputs = Inputs(spark, data_dir)
    daily_facts = facts.build_position_facts(inputs.snapshots)
    mapping = get_current_mapping(inputs.mappings)
    return star.with_dimensions(daily_facts, mapping).select(*star.DASHBOARD_COLUMNS)
