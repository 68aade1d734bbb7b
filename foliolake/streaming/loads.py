"""Streaming ingest, silver and gold loads, driven by new data, not a schedule and watermark."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from foliolake.days import utc_today
from foliolake.jobs.gold import restate_accounts
from foliolake.jobs.ingest import ingest
from foliolake.jobs.silver import add_files
from foliolake.sources.lake import Lake
from foliolake.streaming.runner import Runner


def start_ingest(
    lake: Lake, registry: DataFrame, responses: DataFrame, runner: Runner
) -> StreamingQuery:
    """Stream API responses into bronze, deduplicating across all micro-batches."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so a replayed batch keeps the same identifier.
        query_id = lake.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        ingest(lake, batch_df, registry, batch=f"{query_id}-{batch_id}")

    return runner.start(responses, process_batch)


def start_silver(lake: Lake, files: DataFrame, runner: Runner) -> StreamingQuery:
    """Stream landed files into bronze and silver, loading each line exactly once, even if late."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        add_files(lake, batch_df, utc_today())

    return runner.start(files, process_batch)


def start_refresh(
    lake: Lake, mapping: DataFrame, files: DataFrame, runner: Runner
) -> StreamingQuery:
    """Start a streaming query that updates silver and the star schema from landed files.

    A micro-batch only identifies the affected accounts and dates. Their facts are rebuilt from all
    of their silver rows, so a new file never removes earlier snapshots from the same day.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        today = utc_today()
        restate_accounts(lake, mapping, add_files(lake, batch_df, today), today)

    return runner.start(files, process_batch)
