"""Individual bronze, silver and gold steps, for previewing a load or debugging a bad value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from foliolake.functions.paths import ACCOUNT, POSITIONS, folder_day, object_key
from foliolake.operators import account_windows, assets, calendar, facts, payloads
from foliolake.operators.flatten import flatten, silver_rows
from foliolake.operators.lines import extract_position_lines
from foliolake.plans.staging import get_day_range, create_lake_with_positions
from foliolake.schemas import SNAPSHOT_SCHEMA
from foliolake.sources.inputs import Inputs
from foliolake.sources.mapping import get_current_mapping


def dataset_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's declared shape and bronze object key, both null if unregistered."""
    inputs = Inputs(spark, data_dir)
    responses_df = inputs.responses.select(
        "response_id", "dataset", "fetched_at"
    ).distinct()
    return payloads.route_responses(responses_df, inputs.registry).select(
        "response_id",
        "dataset",
        "declared_shape",
        object_key("prefix", "dataset", "fetched_at").alias("object_key"),
    )


def payload_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the timestamped bronze lines for ``list`` datasets, one per element."""
    return _bronze_lines_for_shape(Inputs(spark, data_dir), "list")


def payload_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the timestamped bronze lines for ``object`` datasets."""
    return _bronze_lines_for_shape(Inputs(spark, data_dir), "object")


def payload_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the timestamped bronze lines for ``items`` envelope datasets, one per item."""
    return _bronze_lines_for_shape(Inputs(spark, data_dir), "items")


def partition_date_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed file's partition date, or null for misplaced and dead-letter files."""
    partition_date = coalesce(
        *(folder_day("file_path", dataset) for dataset in (POSITIONS, ACCOUNT))
    )
    return Inputs(spark, data_dir).files.select(
        "file_id", "file_path", partition_date.alias("folder_day")
    )


def bronze_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the positions files into bronze and read back all lines."""
    lake = create_lake_with_positions(Inputs(spark, data_dir))
    return lake.bronze.read(lake.positions_prefix).drop("dataset")


def silver_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the positions files into typed silver rows without writing them."""
    return silver_rows(
        flatten(extract_position_lines(Inputs(spark, data_dir).files))
    ).select(*SNAPSHOT_SCHEMA)


def daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each position's daily opening price, closing values and snapshot row count."""
    return facts.build_daily_bars(Inputs(spark, data_dir).snapshots)


def previous_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous closing price and date used to calculate each daily return."""
    return facts.with_previous_close(daily_close(spark, data_dir)).select(
        "account_id",
        "ticker",
        "ingested_date",
        "close_price",
        "previous_date",
        "previous_close",
    )


def placeholder_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return placeholder asset dimension rows for held tickers without a mapping entry."""
    inputs = Inputs(spark, data_dir)
    dim_asset_df = assets.reconcile_assets(
        get_current_mapping(inputs.mappings), inputs.snapshots
    )
    return dim_asset_df.filter("symbol IS NULL")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension for the full snapshot date range, including days without data."""
    date_range_df = Inputs(spark, data_dir).snapshots.agg(
        F.min("ingested_date").alias("start_date"),
        F.max("ingested_date").alias("end_date"),
    )
    return calendar.build_calendar_rows(calendar.build_date_spine(date_range_df))


def incremental_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each account's next gold load window and row count without advancing watermarks."""
    inputs = Inputs(spark, data_dir)
    run_date = get_day_range(inputs.snapshots).end
    daily_counts_df = account_windows.count_rows_per_day(inputs.snapshots)
    return account_windows.compute_load_progress(
        daily_counts_df, inputs.watermarks, account_windows.GOLD, run_date
    )


def backfill_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold backfill requests whose ranges contain data, with missing end dates filled in."""
    inputs = Inputs(spark, data_dir)
    ranges_df = account_windows.get_backfill_ranges(
        inputs.requests, account_windows.GOLD
    )
    ranges_with_data_df = account_windows.filter_ranges_with_data(
        ranges_df, inputs.snapshots
    )
    return ranges_with_data_df.select(
        "request_id", "account_id", "start_date", "end_date"
    )


def _bronze_lines_for_shape(inputs: Inputs, shape: str) -> DataFrame:
    routed_df = payloads.route_responses(inputs.responses, inputs.registry)
    deduplicated_df = routed_df.filter(col("declared_shape") == shape).dropDuplicates(
        ["response_id"]
    )
    return payloads.bronze_lines(
        payloads.encode(payloads.validate_shapes(deduplicated_df))
    ).selectExpr("file_id AS response_id", "line_no AS record_no", "dataset", "line")
