"""Small helpers for composing expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, transform, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(column) if isinstance(column, str) else column


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), body)[0]


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` in a generator so that downstream filters and projections cannot inline it.

    Catalyst copies a column's expression into every filter that it pushes down, which would parse
    the same JSON text several times per row. It never does so with a generator's output.
    """
    return explode(array(value))


def clip(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp ``value`` to the range ``[low, high]``, preserving nulls."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)
