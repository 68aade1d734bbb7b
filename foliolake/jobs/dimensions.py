"""Maintain the asset and date dimensions so that every fact row joins to one row in each."""

import logging

from pyspark.sql import DataFrame

from foliolake.concurrency import run_concurrently
from foliolake.operators.assets import reconcile_assets, rejected_entries
from foliolake.operators.calendar import build_calendar_rows
from foliolake.sources.lake import ASSET_TABLE, CALENDAR_TABLE, Lake
from foliolake.sources.scratch import materialize

logger = logging.getLogger(__name__)


def refresh_assets(
    lake: Lake, mapping: DataFrame, held_tickers: DataFrame | None = None
) -> int:
    """Overwrite the asset dimension from the mapping and return the number of unmapped tickers.

    Unmapped tickers in ``held_tickers`` or the existing dimension get placeholder rows, so that
    positions sold long ago still join. If the dimension is missing, for example after a crash
    during its overwrite, the tickers are recovered from the fact table.

    The new rows are materialized first, so an unreadable mapping leaves the dimension unchanged.
    The write is skipped if they match the existing rows.
    """
    return _write_assets(lake, mapping, _reconcile_assets(lake, mapping, held_tickers))


def extend_calendar(lake: Lake, dates: DataFrame) -> None:
    """Add missing dates to the date dimension. ``dates`` must be unique on ``full_date``."""
    import_calendar(lake, build_calendar_rows(dates))


def import_calendar(lake: Lake, calendar_rows: DataFrame) -> None:
    """Append the calendar rows that are not yet in the date dimension.

    Existing rows are never overwritten, so manual edits such as holidays are preserved.
    """
    new_rows = calendar_rows.join(lake.dim_date.read(), "date_id", "left_anti")
    if not lake.dim_date.exists() or not new_rows.isEmpty():
        lake.dim_date.append(new_rows, rebalance=False)
    lake.register(CALENDAR_TABLE)


def update_dimensions(
    lake: Lake, mapping: DataFrame, held_tickers: DataFrame, dates: DataFrame
) -> int:
    """Update both dimensions for the given tickers and dates; return the unmapped ticker count."""
    assets = _reconcile_assets(lake, mapping, held_tickers)
    unmapped_count, _ = run_concurrently(
        lake.spark,
        lambda: _write_assets(lake, mapping, assets),
        lambda: extend_calendar(lake, dates),
    )
    return unmapped_count


def _reconcile_assets(
    lake: Lake, mapping: DataFrame, held_tickers: DataFrame | None
) -> DataFrame:
    existing_assets = lake.dim_asset.read()
    tickers = (
        existing_assets if existing_assets.inputFiles() else lake.facts.read()
    ).select("ticker")
    if held_tickers is not None:
        tickers = tickers.union(held_tickers.select("ticker"))
    return materialize(reconcile_assets(mapping, tickers))


def _write_assets(lake: Lake, mapping: DataFrame, assets: DataFrame) -> int:
    unmapped_count, *_ = run_concurrently(
        lake.spark,
        assets.filter("symbol IS NULL").count,
        lambda: lake.dim_asset.overwrite_if_changed(assets),
        lambda: lake.rejected_entries.overwrite_if_changed(rejected_entries(mapping)),
    )
    lake.register(ASSET_TABLE)
    if unmapped_count:
        logger.warning("%d tickers have no entry in the asset mapping", unmapped_count)
    return unmapped_count
