"""Silver layer loads and data quality checks."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from foliolake.functions.paths import POSITIONS
from foliolake.jobs import silver
from foliolake.jobs.dead_letters import replay_dead_letters
from foliolake.jobs.ingest import (
    import_dead_letters,
    import_files,
    import_undated_files,
)
from foliolake.operators.account_windows import SILVER, get_backfill_ranges
from foliolake.plans.staging import (
    get_folder_days,
    get_day_range,
    create_lake_with_positions,
    get_bronze_day_range,
    landed_on_time,
)
from foliolake.reports import silver_quality
from foliolake.schemas import SNAPSHOT_SCHEMA
from foliolake.sources.inputs import Inputs
from foliolake.sources.lake import Lake


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all positions files into silver and return the table."""
    lake = create_lake_with_positions(Inputs(spark, data_dir))
    day_range = get_bronze_day_range(lake)
    silver.load_silver(lake, today=day_range.end, start=day_range.start)
    return lake.silver.read().select(*SNAPSHOT_SCHEMA)


def bronze_to_silver_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one incremental load per partition date and return the silver table.

    Each run reads only files that had landed by its run date. Files that arrive after their
    partition's last load are excluded and require a backfill.
    """
    lake = create_lake_with_positions(Inputs(spark, data_dir))
    for run_date in lake.bronze.days(lake.positions_prefix):
        silver.load_silver(lake, run_date, landed_by=run_date)
    return lake.silver.read().select(*SNAPSHOT_SCHEMA, "loaded_on")


def bronze_to_silver_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver after late files are picked up by a closed, an open-ended and a reversed backfill.

    It starts from the files that landed on their own day. Other days and the watermark stay.
    """
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    day_range = get_day_range(get_folder_days(inputs))
    run_date = day_range.end

    import_files(lake, inputs.files.filter(landed_on_time()), [POSITIONS])
    silver.load_silver(lake, run_date, start=day_range.start)
    lake.silver_watermark.write(run_date - timedelta(days=3))

    import_files(lake, inputs.files.filter(~landed_on_time()), [POSITIONS])
    silver.load_silver(
        lake,
        run_date,
        start=run_date - timedelta(days=5),
        end=run_date - timedelta(days=2),
    )
    silver.load_silver(lake, run_date, start=run_date)
    silver.load_silver(
        lake,
        run_date,
        start=run_date - timedelta(days=1),
        end=run_date - timedelta(days=6),
    )
    watermark = lit(lake.silver_watermark.read())
    return lake.silver.read().select(*SNAPSHOT_SCHEMA, watermark.alias("watermark"))


def bronze_to_silver_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all accounts' silver backfill requests in one pass and return the table."""
    inputs = Inputs(spark, data_dir)
    lake = create_lake_with_positions(inputs)
    silver.reload_ranges(
        lake,
        get_backfill_ranges(inputs.requests, SILVER),
        get_bronze_day_range(lake).end,
    )
    return lake.silver.read().select(*SNAPSHOT_SCHEMA)


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver, replay the dead-letter files into it and return each file's replay status."""
    inputs = Inputs(spark, data_dir)
    lake = create_lake_with_positions(inputs)
    day_range = get_bronze_day_range(lake)
    import_dead_letters(lake, inputs.files, [POSITIONS])
    silver.load_silver(lake, today=day_range.end, start=day_range.start)
    return replay_dead_letters(lake, today=day_range.end)


def bronze_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine position lines that cannot be loaded into silver and return them."""
    lake = Lake.scratch(spark)
    silver.quarantine_files(lake, Inputs(spark, data_dir).files)
    return lake.quarantine.read().drop("ingested_date")


def load_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver and return warnings for days without data, missing fields and misplaced files."""
    inputs = Inputs(spark, data_dir)
    lake = create_lake_with_positions(inputs)
    import_undated_files(lake, inputs.files)
    silver.load_silver(
        lake, get_bronze_day_range(lake).end, date.min, date.max, find_warnings=True
    )
    return lake.load_warnings.read()


def snapshot_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one row per position and snapshot and return the rewritten table."""
    lake = Lake.scratch(spark)
    silver.deduplicate(lake, Inputs(spark, data_dir).snapshots)
    return lake.distinct_silver.read()


def snapshot_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily violation rates for the consistency rules on broker-reported values."""
    return silver_quality.compute_consistency_scores(Inputs(spark, data_dir).snapshots)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices far from the daily median across accounts, such as pence quoted as pounds."""
    return silver_quality.find_price_outliers(Inputs(spark, data_dir).snapshots)
