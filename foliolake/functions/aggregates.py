"""Order-based aggregates. Map-side partial aggregation means skewed keys add no extra cost."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct, unix_micros, when

from foliolake.functions.columns import ColumnOrName, as_column

_MAX_SORT_KEY = 2**63 - 1


def nulls_last(timestamp: ColumnOrName) -> Column:
    """Return a timestamp sort key that orders nulls last."""
    return coalesce(unix_micros(timestamp), lit(_MAX_SORT_KEY))


def first_non_null(value: ColumnOrName, order_by: ColumnOrName) -> Column:
    """Return the first non-null ``value`` by ``order_by``, taking the smallest value on a tie."""
    return F.min(_ordering_struct(value, order_by))["value"]


def last_non_null(value: ColumnOrName, order_by: ColumnOrName) -> Column:
    """Return the last non-null ``value`` by ``order_by``, taking the largest value on a tie."""
    return F.max(_ordering_struct(value, order_by))["value"]


def most_frequent(value: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the non-null ``value`` with the highest ``count``, taking the smallest on a tie."""
    return first_non_null(value, -as_column(count))


def total(value: ColumnOrName) -> Column:
    """Sum ``value``, treating nulls as 0 even if every value is null."""
    return coalesce(F.sum(value), lit(0))


def _ordering_struct(value: ColumnOrName, order_by: ColumnOrName) -> Column:
    value = as_column(value)
    return when(value.isNotNull(), struct(order_by, value.alias("value")))
