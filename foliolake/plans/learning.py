"""Queries that train and apply machine learning models on the input tables."""

from pyspark.sql import DataFrame, SparkSession

from foliolake.models import anomalies, exits, factors, sectors, segments, volatility
from foliolake.sources.inputs import Inputs
from foliolake.sources.mapping import get_current_mapping


def sector_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held ticker's sector, training on all other tickers' mapping entries."""
    inputs = Inputs(spark, data_dir)
    return sectors.suggest_sectors(
        inputs.snapshots, get_current_mapping(inputs.mappings)
    )


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into six segments by sector allocation."""
    inputs = Inputs(spark, data_dir)
    return segments.segment_accounts(
        inputs.snapshots, get_current_mapping(inputs.mappings)
    )


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's loadings on the top three return factors by explained variance."""
    return factors.factor_loadings(Inputs(spark, data_dir).snapshots)


def position_exit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each position is sold within two weeks and the actual outcome."""
    return exits.predict_exits(Inputs(spark, data_dir).snapshots)


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's forecast and realized daily volatility over a two-week horizon."""
    return volatility.forecast_moves(Inputs(spark, data_dir).snapshots)


def snapshot_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the last two weeks' snapshots for anomalies per account, with the top feature."""
    inputs = Inputs(spark, data_dir)
    return anomalies.score_snapshots(inputs.snapshots, inputs.log)
