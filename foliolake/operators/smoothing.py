"""Exponential moving average (EMA) implemented with window functions only."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    floor,
    lit,
    row_number,
    when,
)

# The weights within one block differ by at most this factor.
_MAX_WEIGHT_RATIO = 1e30


def with_exponential_average(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    alpha: float,
    output_col: str,
) -> DataFrame:
    """Add the EMA of ``value_col`` as ``output_col``, seeded with the first value.

    The recurrence ``alpha * value + (1 - alpha) * previous`` unrolls to a running sum whose weights
    grow geometrically and would overflow on a long series. The sum therefore restarts in each block
    of rows, and each row adds the decayed totals of the preceding blocks. No history is truncated.
    """
    if not 0 < alpha < 1:
        raise ValueError("The weight must lie strictly between 0 and 1")
    decay = 1 - alpha
    block_size = max(1, int(math.log(_MAX_WEIGHT_RATIO) / -math.log(decay)))

    series_window = Window.partitionBy(*keys).orderBy(order_col)
    index = col("_index")
    offset = index % block_size
    weighted_value = when(index == 0, 1.0).otherwise(alpha) * col(value_col)
    decay_to_block_end = F.pow(lit(decay), block_size - 1 - offset)
    block_window = Window.partitionBy(*keys, floor(index / block_size)).orderBy(
        order_col
    )
    previous_block_sums = collect_list(
        when(offset == block_size - 1, col("_sum"))
    ).over(series_window.rowsBetween(Window.unboundedPreceding, -1))
    carryover = aggregate(
        "_earlier", lit(0.0), lambda acc, block_sum: acc * decay**block_size + block_sum
    )
    return (
        df.withColumn("_index", row_number().over(series_window) - 1)
        .withColumn(
            "_sum", F.sum(weighted_value * decay_to_block_end).over(block_window)
        )
        .withColumn("_earlier", previous_block_sums)
        .withColumn(
            output_col,
            col("_sum") / decay_to_block_end
            + carryover * F.pow(lit(decay), offset + 1),
        )
        .drop("_index", "_sum", "_earlier")
    )
