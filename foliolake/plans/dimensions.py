"""Queries for the asset and calendar dimensions and for asset mapping maintenance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foliolake.jobs import dimensions
from foliolake.jobs.mapping_gate import gate_mappings
from foliolake.operators import calendar
from foliolake.operators.account_windows import (
    GOLD,
    filter_ranges_with_data,
    get_backfill_ranges,
)
from foliolake.plans.staging import get_day_range, parse_current_mapping
from foliolake.reports import instruments
from foliolake.sources.inputs import Inputs
from foliolake.sources.lake import Lake
from foliolake.sources.mapping import get_current_mapping


def dim_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the asset dimension using only the current mapping, and return it."""
    lake = Lake.scratch(spark)
    dimensions.refresh_assets(lake, parse_current_mapping(Inputs(spark, data_dir)))
    return lake.dim_asset.read()


def dim_asset_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the asset dimension once per mapping revision, and return it.

    The first run reads the full history and later runs read only the last day, as daily runs do.
    Rows for sold tickers are still retained.
    """
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    snapshots = inputs.snapshots
    last_day_snapshots = snapshots.filter(
        col("ingested_date") == get_day_range(snapshots).end
    )
    for (revision,) in sorted(inputs.mappings.select("revision").collect()):
        mapping = get_current_mapping(
            inputs.mappings.filter(col("revision") == revision)
        )
        dimensions.refresh_assets(lake, mapping, snapshots)
        snapshots = last_day_snapshots
    return lake.dim_asset.read()


def mapping_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each mapping upload is accepted, its changes and the accounts affected."""
    inputs = Inputs(spark, data_dir)
    return gate_mappings(Lake.scratch(spark), inputs.mappings, inputs.snapshots)


def dim_date_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored calendar extended with every gold backfill range that contains data."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    dimensions.import_calendar(lake, inputs.calendar)
    ranges = filter_ranges_with_data(
        get_backfill_ranges(inputs.requests, GOLD), inputs.snapshots
    )
    dimensions.extend_calendar(lake, calendar.build_date_spine(ranges))
    return lake.dim_date.read()


def unmapped_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return held tickers missing from the current mapping, with the details needed to add them."""
    inputs = Inputs(spark, data_dir)
    return instruments.find_unmapped_tickers(
        inputs.snapshots, get_current_mapping(inputs.mappings)
    )


def mapping_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical value reclassified between sectors by mapping corrections."""
    inputs = Inputs(spark, data_dir)
    return instruments.compute_restated_value(inputs.snapshots, inputs.mappings)


def instrument_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each ticker to its security across listings and ticker or ISIN changes."""
    return instruments.resolve_instruments(Inputs(spark, data_dir).snapshots)
