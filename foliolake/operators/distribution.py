"""Join and partitioning helpers for data skewed by account, ticker or day."""

import math
import operator
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from foliolake.sources.scratch import materialize

# Approximate memory overhead per broadcast row, in addition to its values.
_ROW_OVERHEAD_BYTES = 32
# Fewer rows do not justify the task overhead; more need over half a gigabyte to sort.
_MIN_ROWS_PER_TASK = 100_000
_MAX_ROWS_PER_TASK = 2_000_000
# Below this size, small-file read overhead outweighs the cost of a shuffle to compact them.
_MIN_ROWS_PER_FILE = 10_000


def skew_safe_join(
    df: DataFrame, summary: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to its per-key ``summary`` without sending a hot key to a single task.

    Spark broadcasts the summary if it is small, and otherwise splits skewed partitions of ``df``
    across several tasks. This avoids three common problems with a plain join:

    * The summary comes directly from an aggregation on ``join_keys``, which prevents skew splitting.
      Rebalancing gives it a separate shuffle, whose partitions Spark can replicate.
    * A downstream step groups by ``join_keys`` and reuses the join's partitioning, with the same
      effect. A null-safe join partitions by other expressions, so that step gets its own shuffle.
    * Spark estimates the summary to be as large as its input and broadcasts ``df`` instead. It
      cannot do so in a left join, so an inner join is expressed as a left join plus a filter.
    """
    key_aliases = {key: f"_summary_{key}" for key in join_keys}
    join_condition = reduce(
        operator.and_,
        (col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()),
    )
    summary = summary.withColumnsRenamed(key_aliases).hint("rebalance")
    if how == "inner":
        joined = df.join(
            summary.withColumn("_found", lit(True)), join_condition, "left"
        )
        # A filter on the summary's columns alone would be optimized back into an inner join.
        joined = joined.filter(join_condition.eqNullSafe(col("_found")))
    else:
        joined = df.join(summary, join_condition, how)
    return joined.drop("_found", *key_aliases.values())


def broadcast_if_small(summary: DataFrame) -> DataFrame:
    """Eagerly materialize ``summary`` and add a broadcast or sort-merge join hint based on its size.

    Spark estimates a summary's size from its input. For a tiny summary of a huge table it would
    shuffle the whole table before the actual size is known, and after an ``explode`` it may
    broadcast the wrong side. The size limit is the session's auto-broadcast threshold.
    """
    summary = materialize(summary)
    row_bytes = (
        octet_length(struct(*summary.columns).cast("string")) + _ROW_OVERHEAD_BYTES
    )
    total_bytes = summary.agg(F.sum(row_bytes)).first()[0] or 0
    return summary.hint(
        "broadcast"
        if total_bytes <= _get_broadcast_threshold(summary.sparkSession)
        else "merge"
    )


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` only if it has so few partitions that most cores would be idle.

    JSON compresses so well that one small Parquet split can take minutes to parse. Repartitioning
    colocates rows with equal ``keys``.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if df.rdd.getNumPartitions() < parallelism / 2
        else df
    )


def estimate_sort_partitions(df: DataFrame) -> int:
    """Eagerly count ``df`` and estimate the number of partitions needed to sort it in memory.

    Returns the session's shuffle partition count unless there are very few or very many rows.
    """
    row_count = df.count()
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(
        min(shuffle_partitions, row_count // _MIN_ROWS_PER_TASK + 1),
        math.ceil(row_count / _MAX_ROWS_PER_TASK),
    )


def repartition_for_write(scan: DataFrame, partition_col: str) -> DataFrame:
    """Eagerly profile a table ``scan`` and distribute it for one file per task and partition value.

    Shuffled Parquet rows take several times their stored size, so only scans that would produce
    small files are shuffled. An input split that is too large to sort in memory is read by several
    tasks, each of which keeps one hash bucket of ``partition_col``.
    """
    avg_file_rows, max_split_rows, max_split_files, non_empty_splits = (
        _compute_split_stats(scan, partition_col)
    )
    if not non_empty_splits or avg_file_rows < _MIN_ROWS_PER_FILE:
        return scan.hint("rebalance", partition_col)
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    # Hash buckets are uneven, so target half the number of rows a task can sort.
    target_buckets = max(
        2 * max_split_rows / _MAX_ROWS_PER_TASK, parallelism / non_empty_splits
    )
    num_buckets = min(max_split_files, math.ceil(target_buckets))
    bucket = pmod(xxhash64(partition_col), lit(num_buckets))
    return reduce(
        DataFrame.union,
        (scan.filter(bucket == bucket_id) for bucket_id in range(num_buckets)),
    )


def can_write_without_shuffle(df: DataFrame, partition_col: str) -> bool:
    """Eagerly check whether ``df`` can be written as is without small files or oversized tasks."""
    avg_file_rows, max_split_rows, _, non_empty_splits = _compute_split_stats(
        df, partition_col
    )
    return (
        non_empty_splits > 0
        and avg_file_rows >= _MIN_ROWS_PER_FILE
        and max_split_rows <= _MAX_ROWS_PER_TASK
    )


def _compute_split_stats(scan: DataFrame, partition_col: str) -> Row:
    """Return mean rows per output file, max rows and files per split, and non-empty split count."""
    file_stats = scan.groupBy(
        spark_partition_id().alias("split"), partition_col
    ).count()
    split_stats = file_stats.groupBy("split").agg(
        F.sum("count").alias("rows"), count("*").alias("files")
    )
    return split_stats.selectExpr(
        "sum(rows) / sum(files)", "max(rows)", "max(files)", "count(*)"
    ).first()


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)
