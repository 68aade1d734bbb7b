"""Time-based train/test splits for forecasting models.

An anchor is a forecast origin: features use data up to that day, and labels use the following
``horizon`` days. The cutoff is the test anchor. Training anchors are spaced weekly back to the start
of the data, and end early enough that their labels are known by the cutoff.

Rows are not replicated for every anchor. Each row contributes to the labels of the few anchors just
before it and to the features of the next one. Running totals then carry it to all later anchors.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    lit,
    sequence,
    transform,
    when,
)

from foliolake.days import get_date_range

_DAYS_PER_WEEK = 7


@dataclass(frozen=True)
class Backtest:
    """A train/test split defined by a cutoff date and the weekly training anchors before it."""

    cutoff: date
    horizon: int

    @classmethod
    def on_last_days(cls, df: DataFrame, horizon: int) -> "Backtest":
        """Create a backtest that holds out the last ``horizon`` days of ``df``."""
        date_range = get_date_range(df)
        return cls(
            (date_range.end if date_range else date.today()) - timedelta(days=horizon),
            horizon,
        )

    def is_anchor(self, day: Column) -> Column:
        """Return whether ``day`` is the cutoff or a training anchor."""
        lead_days = self._days_to_last_training_anchor(day)
        return (day == self.cutoff) | (
            (lead_days >= 0) & (lead_days % _DAYS_PER_WEEK == 0)
        )

    def is_tested(self) -> Column:
        """Return whether a row is in the test set, i.e. its anchor is the cutoff."""
        return col("anchor") == self.cutoff

    def as_outcomes(self, df: DataFrame) -> DataFrame:
        """Explode each row into one per ``anchor`` on its date or up to ``horizon`` days before."""
        day_offsets = sequence(lit(0), lit(self.horizon))
        candidate_days = transform(day_offsets, lambda n: date_sub("ingested_date", n))
        return df.withColumn(
            "anchor", explode(F.filter(candidate_days, self.is_anchor))
        )

    def as_past(self, df: DataFrame) -> DataFrame:
        """Keep rows up to the cutoff and assign each the first ``anchor`` on or after its date."""
        day = col("ingested_date")
        lead_days = self._days_to_last_training_anchor(day)
        anchor = when(
            lead_days >= 0, date_add(day, lead_days % _DAYS_PER_WEEK)
        ).otherwise(self.cutoff)
        return df.filter(day <= self.cutoff).withColumn("anchor", anchor)

    def _days_to_last_training_anchor(self, day: Column) -> Column:
        return datediff(lit(self.cutoff), day) - self.horizon


def expanding_window(key: str) -> WindowSpec:
    """Return an expanding window over anchors per ``key``. Expects one row per key and anchor."""
    return Window.partitionBy(key).orderBy("anchor")
