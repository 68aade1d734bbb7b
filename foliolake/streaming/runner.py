"""Helpers for reading file streams and processing them with ``foreachBatch``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from foliolake.schemas import Schema, to_ddl


def read_inbox(
    spark: SparkSession,
    input_dir: str,
    schema: Schema,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read Parquet files arriving in ``input_dir`` as a stream with an explicit schema."""
    reader = spark.readStream.schema(to_ddl(schema))
    if max_bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(input_dir)


@dataclass(frozen=True)
class Runner:
    """Runs a streaming query with a checkpoint location and an optional trigger interval.

    Without an ``interval`` (e.g. ``"1 minute"``), the query processes all available data and stops.
    In both modes, the next run resumes from the checkpoint.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start the query, passing each batch's new or updated rows and ID to ``process_batch``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )
