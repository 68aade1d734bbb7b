"""Skew-safe lookup of the previous and next values in a time series.

A plain window processes a key's whole series in one task, which is fine for nearly all keys. Skewed
keys are split into buckets at time quantiles instead, so even bursts are distributed evenly. The
buckets are sorted in parallel, and only one summary row per bucket is exchanged between them.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    isnotnull,
    unix_micros,
)

from foliolake.functions.aggregates import total
from foliolake.operators.distribution import broadcast_if_small, skew_safe_join
from foliolake.sources.scratch import materialize

ROWS_PER_PIECE = 50_000
# Cap the bucket count because the quantile sketch grows with it. Past the cap, buckets get larger.
_MAX_TIME_BUCKETS = 10_000


def with_neighbours(
    events: DataFrame, keys: Sequence[str], time: str, value: str
) -> DataFrame:
    """Add the ``previous`` and ``following`` non-null ``value`` of each event's series.

    ``value`` must have the same sort order as ``time``: either that column or a struct that starts
    with it. Events with a null ``value`` receive neighbours but are never used as one. They sort
    after other events with the same timestamp, which makes this a bidirectional as-of join.
    ``remaining`` counts the non-null values from the event through the end of its series.
    """
    events = materialize(events)
    skewed_keys = events.groupBy(*keys).count().filter(col("count") > ROWS_PER_PIECE)
    skewed_row_count = skewed_keys.agg(total("count")).first()[0]
    if not skewed_row_count:
        return _with_neighbours_in_partition(events, keys, time, value)

    skewed_keys = broadcast_if_small(skewed_keys.select(*keys))
    regular_events = skew_safe_join(events, skewed_keys, keys, "left_anti")
    skewed_events = skew_safe_join(events, skewed_keys, keys, "left_semi")
    bucketed = _assign_time_buckets(
        skewed_events,
        time,
        min(math.ceil(skewed_row_count / ROWS_PER_PIECE), _MAX_TIME_BUCKETS),
    )
    return _with_neighbours_in_partition(regular_events, keys, time, value).unionByName(
        _with_neighbours_across_buckets(bucketed, keys, time, value)
    )


def _with_neighbours_in_partition(
    events: DataFrame, keys: Sequence[str], time: str, value: str
) -> DataFrame:
    newest_first = Window.partitionBy(*keys).orderBy(desc(time), isnotnull(value))
    running_window = newest_first.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return events.select(
        "*",
        _nearest_non_null("lead", value).over(newest_first).alias("previous"),
        _nearest_non_null("lag", value).over(newest_first).alias("following"),
        count(value).over(running_window).alias("remaining"),
    )


def _assign_time_buckets(events: DataFrame, time: str, num_buckets: int) -> DataFrame:
    """Add ``_piece``, a time-ordered bucket index with roughly equal event counts per bucket."""
    events = events.withColumn("_micros", unix_micros(time).cast("double"))
    discretizer = QuantileDiscretizer(
        numBuckets=num_buckets,
        inputCol="_micros",
        outputCol="_piece",
        relativeError=0.25 / num_buckets,
    )
    return discretizer.fit(events).transform(events).drop("_micros")


def _with_neighbours_across_buckets(
    events: DataFrame, keys: Sequence[str], time: str, value: str
) -> DataFrame:
    """Find neighbours within each bucket, then fill in boundaries from the series' other buckets."""
    bucket_keys = [*keys, "_piece"]
    newest_first = Window.partitionBy(*keys).orderBy(desc("_piece"))
    boundaries = (
        events.groupBy(*bucket_keys)
        .agg(
            F.min(value).alias("first"),
            F.max(value).alias("last"),
            count(value).alias("size"),
        )
        .select(
            *bucket_keys,
            _nearest_non_null("lead", "last").over(newest_first).alias("_before"),
            _nearest_non_null("lag", "first").over(newest_first).alias("_after"),
            (F.sum("size").over(newest_first) - col("size")).alias("_later"),
        )
    )
    return (
        skew_safe_join(
            _with_neighbours_in_partition(events, bucket_keys, time, value),
            broadcast_if_small(boundaries),
            bucket_keys,
        )
        .withColumn("previous", coalesce("previous", "_before"))
        .withColumn("following", coalesce("following", "_after"))
        .withColumn("remaining", col("remaining") + col("_later"))
        .drop("_piece", "_before", "_after", "_later")
    )


def _nearest_non_null(window_function: str, column: str) -> Column:
    return expr(f"{window_function}({column}) IGNORE NULLS")
