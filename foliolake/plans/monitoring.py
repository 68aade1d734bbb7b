"""Ingestion monitoring queries."""

from pyspark.sql import DataFrame, SparkSession

from foliolake.reports import monitoring
from foliolake.sources.inputs import Inputs


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize record counts, durations and status for each ingestion run."""
    return monitoring.compute_run_totals(Inputs(spark, data_dir).log)


def error_rate_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error rates per dataset and five-minute window, flagging alarm threshold breaches."""
    return monitoring.compute_error_rates(Inputs(spark, data_dir).log)


def alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each error alarm fired and cleared, and the number of affected accounts."""
    return monitoring.incidents(Inputs(spark, data_dir).log)


def schedule_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the scheduled snapshots that each account missed."""
    return monitoring.find_missed_snapshots(Inputs(spark, data_dir).log)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logged and silver row counts per account and day to find missing or duplicate loads."""
    inputs = Inputs(spark, data_dir)
    return monitoring.reconcile_loads(inputs.log, inputs.snapshots)


def late_file_backfills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute backfill date ranges for late-arriving files that the daily runs missed."""
    return monitoring.plan_late_file_backfills(Inputs(spark, data_dir).files)


def staleness_at_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the account's data staleness and next refresh time for each failed call."""
    inputs = Inputs(spark, data_dir)
    return monitoring.compute_failure_staleness(inputs.log, inputs.snapshots)


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latencies of fetches and writes per dataset and day."""
    return monitoring.compute_latency_quantiles(Inputs(spark, data_dir).log)
