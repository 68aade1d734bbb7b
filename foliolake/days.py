"""Date range utilities. All loads operate on whole calendar days."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``start`` to ``end``. A reversed range is empty and falsy."""

    start: date
    end: date

    def __len__(self) -> int:
        return max(0, (self.end - self.start).days + 1)

    def __iter__(self) -> Iterator[date]:
        return (self.start + offset * ONE_DAY for offset in range(len(self)))

    def __contains__(self, day: object) -> bool:
        return isinstance(day, date) and self.start <= day <= self.end

    def __str__(self) -> str:
        return f"{self.start} to {self.end}"

    def covers(self, column: str = "ingested_date") -> Column:
        """Return a filter for this range, with literal bounds to allow predicate pushdown."""
        return col(column).between(
            expr(f"DATE '{self.start}'"), expr(f"DATE '{self.end}'")
        )

    def with_lookback(self) -> "DayRange":
        """Return the range extended back one day, to include the prior closes that returns need."""
        return DayRange(self.start - ONE_DAY, self.end)


def utc_today() -> date:
    """Return the current UTC date."""
    return datetime.now(UTC).date()


def get_date_range(df: DataFrame, column: str = "ingested_date") -> DayRange | None:
    """Return the range from the earliest to the latest date in ``df``, or None if it has none."""
    start, end = df.agg(F.min(column), F.max(column)).first()
    return DayRange(start, end) if start else None


def collect_distinct_dates(df: DataFrame, column: str = "ingested_date") -> list[date]:
    """Collect the sorted distinct non-null dates in ``df``. One row per day keeps this small."""
    return sorted(day for (day,) in df.select(column).distinct().collect() if day)
