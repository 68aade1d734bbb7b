"""Scratch lake setup helpers for queries that run jobs."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from foliolake.days import ONE_DAY, DayRange, get_date_range, utc_today
from foliolake.functions.dates import utc_day
from foliolake.functions.paths import POSITIONS, folder_day
from foliolake.jobs.ingest import import_files
from foliolake.operators.lines import filter_dataset_files
from foliolake.schemas import DIM_ASSET_SCHEMA
from foliolake.sources.inputs import Inputs, create_empty_df
from foliolake.sources.lake import Lake
from foliolake.sources.mapping import get_current_mapping
from foliolake.sources.scratch import materialize


def create_lake_with_positions(inputs: Inputs, **options) -> Lake:
    """Create a scratch lake and import all positions files into bronze."""
    lake = Lake.scratch(inputs.spark, **options)
    import_files(lake, inputs.files, [POSITIONS])
    return lake


def get_folder_days(inputs: Inputs) -> DataFrame:
    """Return the partition date of each positions file as ``ingested_date``."""
    return filter_dataset_files(inputs.files, POSITIONS).select("ingested_date")


def landed_on_time() -> Column:
    """Return a predicate for positions files that landed on or before their partition date."""
    return utc_day("landed_at") <= folder_day("file_path", POSITIONS)


def get_day_range(df: DataFrame) -> DayRange:
    """Return the date range of ``df``, defaulting to the current UTC date if it is empty.

    Callers use the end of the range as the run date.
    """
    return get_date_range(df) or DayRange(utc_today(), utc_today())


def get_bronze_day_range(lake: Lake) -> DayRange:
    """Return the date range of bronze positions partitions, defaulting to the current UTC date."""
    partition_dates = lake.bronze.days(lake.positions_prefix) or [utc_today()]
    return DayRange(partition_dates[0], partition_dates[-1])


def parse_current_mapping(inputs: Inputs) -> DataFrame:
    """Parse the current asset mapping and materialize it for reuse across runs."""
    return materialize(get_current_mapping(inputs.mappings))


def create_empty_mapping(spark: SparkSession) -> DataFrame:
    """Create an empty mapping for loads that only need facts. Every ticker gets a placeholder."""
    return create_empty_df(spark, DIM_ASSET_SCHEMA)


def init_watermarks_before(lake: Lake, start_date: date) -> None:
    """Set the silver and gold watermarks so that the next loads begin at ``start_date``."""
    lake.silver_watermark.write(start_date - ONE_DAY)
    lake.gold_watermark.write(start_date - ONE_DAY)
