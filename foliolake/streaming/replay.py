"""Replay a stored table through a streaming job to bootstrap it from history or to test it."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import datediff, floor, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from foliolake.days import get_date_range
from foliolake.sources import filesystem
from foliolake.sources.scratch import make_scratch_path
from foliolake.streaming.runner import Runner, read_inbox

StreamingJob = Callable[[DataFrame, Runner], StreamingQuery]

# One task reads a whole row group, which at Parquet's default size can hold a gigabyte of JSON.
_ROW_GROUP_BYTES = 1 << 21


def deliveries_by_day(
    table: DataFrame, arrival_date: Column, num_batches: int = 2
) -> list[DataFrame]:
    """Split ``table`` into ``num_batches`` batches covering equal ranges of arrival dates."""
    date_range = get_date_range(table.select(arrival_date.alias("day")), "day")
    if date_range is None:
        return [table]
    elapsed_fraction = datediff(arrival_date, lit(date_range.start)) / len(date_range)
    return [
        table.filter(zeroifnull(floor(elapsed_fraction * num_batches)) == i)
        for i in range(num_batches)
    ]


def replay(batches: list[DataFrame], job: StreamingJob) -> None:
    """Write each batch to an input directory and run ``job`` to completion before the next.

    Every run after the first is a restart that recovers only from its checkpoint and tables.
    """
    spark = batches[0].sparkSession
    schema = dict(batches[0].dtypes)
    scratch_dir = make_scratch_path(spark)
    input_dir = filesystem.join(scratch_dir, "inbox")
    runner = Runner(filesystem.join(scratch_dir, "checkpoint"))
    for batch_df in batches:
        batch_df.write.mode("append").option(
            "parquet.block.size", _ROW_GROUP_BYTES
        ).parquet(input_dir)
        job(read_inbox(spark, input_dir, schema), runner).awaitTermination()
