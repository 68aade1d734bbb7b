"""Run planning, step callbacks and watermark commits shared by the silver and gold stages."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from foliolake.days import ONE_DAY, DayRange
from foliolake.sources.watermark import Watermark

# Called with the name of each step once its writes are durable. Raising aborts the run.
StepListener = Callable[[str], None]


class RunStopped(Exception):
    """Raised to intentionally stop a run between steps."""


def ignore_step(_: str) -> None:
    """Do nothing. This is the default step listener."""


def stop_after(last_step: str) -> StepListener:
    """Return a listener that stops the run after a step, to inspect its output or test recovery."""

    def on_step(step: str) -> None:
        if step == last_step:
            raise RunStopped(f"Stopped after {step}")

    return on_step


@dataclass(frozen=True)
class Run:
    """A single run of a stage: the date range to load and the watermark to update, if any."""

    days: DayRange
    watermark: Watermark | None

    @classmethod
    def plan(
        cls,
        watermark: Watermark,
        today: date,
        start: date | None = None,
        end: date | None = None,
    ) -> "Run":
        """Plan a backfill if ``start`` is given, otherwise an incremental run.

        A backfill runs through ``end`` or today and does not update the watermark. An incremental
        run catches up from the watermark and always includes today, whose snapshots are still
        arriving. The first incremental run loads only today; older history requires a backfill.
        """
        if start is not None:
            return cls(DayRange(start, end or today), None)
        last_complete_day = watermark.read()
        is_behind = last_complete_day is not None and last_complete_day < today
        return cls(
            DayRange(last_complete_day + ONE_DAY if is_behind else today, today),
            watermark,
        )

    def commit(self) -> None:
        """Set the watermark to the day before the run's end date. Call after all writes finish."""
        if self.watermark is not None:
            self.watermark.write(self.days.end - ONE_DAY)
