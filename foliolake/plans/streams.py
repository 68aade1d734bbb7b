"""Replay full input tables through the streaming jobs in arrival order, restarting midway."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from foliolake.functions.dates import utc_day
from foliolake.operators.calls import CALL_KEY
from foliolake.operators.current import MEASURES
from foliolake.operators.daily import POSITION_KEY
from foliolake.operators.payloads import OK
from foliolake.plans.staging import parse_current_mapping
from foliolake.schemas import FACT_SCHEMA, SNAPSHOT_SCHEMA
from foliolake.sources.inputs import Inputs
from foliolake.sources.lake import Lake
from foliolake.streaming import alarms, loads, price_alerts, valuation
from foliolake.streaming.replay import deliveries_by_day, replay


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream API responses into bronze and count the outcomes per account, dataset and date."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    replay(
        _response_batches(inputs), partial(loads.start_ingest, lake, inputs.registry)
    )

    group_keys = ["account_id", "dataset", "ingested_date"]
    receipts_df = lake.receipts.read().select(*group_keys, "verdict")
    lines_df = lake.bronze.read_all(inputs.prefixes().values()).select(
        *group_keys, "line_no"
    )
    return (
        receipts_df.unionByName(lines_df, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            count("verdict").alias("responses"),
            count_if(col("verdict") != OK).alias("rejected"),
            count("line_no").alias("records"),
        )
    )


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the file stream and return silver with each row's source file ID and line number."""
    lake = Lake.scratch(spark)
    replay(_file_batches(Inputs(spark, data_dir)), partial(loads.start_silver, lake))
    return lake.silver.read().select("file_id", "line_no", *SNAPSHOT_SCHEMA)


def stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh silver and gold from the file stream and return the final fact table."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    replay(
        _file_batches(inputs),
        partial(loads.start_refresh, lake, parse_current_mapping(inputs)),
    )
    return lake.facts.read().select(*FACT_SCHEMA)


def stream_error_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ingest log and return error alarms per account and five-minute window."""
    lake = Lake.scratch(spark)
    replay(
        _log_batches(Inputs(spark, data_dir)), partial(alarms.start_error_alarms, lake)
    )
    return alarms.get_alarm_table(lake).read().select(*alarms.ALARM_SCHEMA)


def stream_failure_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's failed calls from the log stream and return the outages."""
    lake = Lake.scratch(spark)
    replay(_log_batches(Inputs(spark, data_dir)), partial(alarms.start_outages, lake))
    return alarms.get_outage_table(lake).read().select(*alarms.OUTAGE_SCHEMA)


def stream_portfolio_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each account's value from the snapshot stream and return the final values."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    replay(
        _snapshot_batches(inputs, *MEASURES),
        partial(valuation.start_account_values, lake),
    )
    return (
        valuation.get_value_table(lake).read().select(*valuation.ACCOUNT_VALUE_SCHEMA)
    )


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price moves over 5% in the snapshot stream and return the unretracted alerts."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    replay(
        _snapshot_batches(inputs, "current_price"),
        partial(price_alerts.start_price_alerts, lake),
    )
    return (
        price_alerts.get_alert_table(lake)
        .read()
        .select(*price_alerts.PRICE_ALERT_SCHEMA)
    )


def stream_summary_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's streamed summary with its positions and return the match results."""
    lake = Lake.scratch(spark)
    replay(
        _response_batches(Inputs(spark, data_dir)),
        partial(valuation.start_summary_matches, lake),
    )
    return (
        valuation.get_match_table(lake).read().select(*valuation.SUMMARY_MATCH_SCHEMA)
    )


def _response_batches(inputs: Inputs) -> list[DataFrame]:
    return deliveries_by_day(inputs.responses, utc_day("fetched_at"))


def _file_batches(inputs: Inputs) -> list[DataFrame]:
    return deliveries_by_day(inputs.files, utc_day("landed_at"))


def _log_batches(inputs: Inputs) -> list[DataFrame]:
    log_df = inputs.log.select(*CALL_KEY, "account_id", "ts", "errors")
    return deliveries_by_day(log_df, utc_day("ts"))


def _snapshot_batches(inputs: Inputs, *measures: str) -> list[DataFrame]:
    snapshots_df = inputs.snapshots.select(
        *POSITION_KEY, "ingested_timestamp", "ingested_date", *measures
    )
    return deliveries_by_day(snapshots_df, col("ingested_date"))
