"""Track a stage's last fully processed date. This is not an event-time watermark."""

import json
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from foliolake.sources import filesystem

_WATERMARK_FIELD = "last_processed_date"


class UnreadableWatermarkError(RuntimeError):
    """Raised when the watermark file exists but does not contain a valid date."""


@dataclass(frozen=True)
class Watermark:
    """The last processed date, persisted in a JSON file."""

    spark: SparkSession
    path: str

    def read(self) -> date | None:
        """Return the last processed date, or None before the first run.

        Raises on a corrupt file, since treating it as a first run would silently skip missed days.
        """
        if not filesystem.exists(self.spark, self.path):
            return None
        try:
            state = json.loads(filesystem.read_text(self.spark, self.path))
            return date.fromisoformat(state[_WATERMARK_FIELD])
        except (KeyError, TypeError, ValueError) as error:
            raise UnreadableWatermarkError(
                f"No {_WATERMARK_FIELD} in {self.path}"
            ) from error

    def write(self, processed_date: date) -> None:
        """Save ``processed_date`` as the last fully processed date."""
        filesystem.write_text(
            self.spark,
            self.path,
            json.dumps({_WATERMARK_FIELD: processed_date.isoformat()}),
        )
