"""Load the silver layer from bronze in full daily partitions."""

import logging
from collections.abc import Container, Sequence
from dataclasses import dataclass, field
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, expr, isnotnull, isnull, lit

from foliolake.concurrency import run_concurrently
from foliolake.days import DayRange, collect_distinct_dates
from foliolake.functions.dates import utc_day
from foliolake.functions.paths import POSITIONS
from foliolake.jobs.ingest import import_files
from foliolake.jobs.runs import Run, StepListener, ignore_step
from foliolake.operators.account_windows import explode_ranges_to_days
from foliolake.operators.daily import ACCOUNT_DAY_KEY
from foliolake.operators.dedup import distinct_snapshots
from foliolake.operators.distribution import (
    can_write_without_shuffle,
    skew_safe_join,
    repartition_for_write,
    repartition_if_small,
)
from foliolake.operators.flatten import (
    flatten,
    get_rejected_lines,
    silver_rows,
    find_unloadable_lines,
)
from foliolake.operators.lines import filter_dataset_files, extract_position_lines
from foliolake.reports.load_warnings import (
    find_missing_fields,
    find_days_without_data,
    misplaced_files,
)
from foliolake.schemas import NUMERIC_FIELDS
from foliolake.sources.bronze import FILE_COLUMNS, IN_BRONZE_COLUMN
from foliolake.sources.inputs import create_empty_df
from foliolake.sources.lake import SILVER_TABLE, Lake
from foliolake.sources.scratch import cached, materialize

logger = logging.getLogger(__name__)

_LINE_KEY = ("file_id", "account_id", "line_no")
# Long backfills run in batches, since each batch is cached for the silver and quarantine writes.
_DAYS_PER_BATCH = 7


@dataclass(frozen=True)
class SilverReport:
    """Silver load summary: loaded and quarantined row counts, and the days covered by each.

    ``empty_fields`` lists numeric fields that are null in every loaded record, e.g. because the
    broker renamed them. ``nested_folders`` lists subfolders of date partitions whose files were
    not loaded.
    """

    days: list[date]
    rows: int
    quarantined_days: list[date]
    quarantined: int
    empty_fields: list[str] = field(default_factory=list)
    nested_folders: list[str] = field(default_factory=list)


def load_silver(
    lake: Lake,
    today: date,
    start: date | None = None,
    end: date | None = None,
    *,
    landed_by: date | None = None,
    find_warnings: bool = False,
    on_step: StepListener = ignore_step,
) -> SilverReport:
    """Load silver incrementally from its watermark, or backfill from ``start`` through ``end``.

    Each day with rows overwrites its silver partition, so reruns are idempotent. If there are no
    rows, silver and the watermark are unchanged. ``landed_by`` excludes files that landed after
    that UTC date, to reproduce a past run. The only step is ``silver``.

    With ``find_warnings``, an extra pass writes to ``lake.load_warnings`` each account's days with
    no data or a missing numeric field, and all misplaced files. Warnings never fail the load.
    """
    run = Run.plan(lake.silver_watermark, today, start, end)
    report = reload_days(lake, run.days, today, landed_by)
    if find_warnings:
        _write_load_warnings(lake, run.days, landed_by)
    if report.rows:
        on_step("silver")
        run.commit()
    logger.info("Silver, %s: %s", run.days, report)
    return report


def reload_days(
    lake: Lake, days: Container[date], today: date, landed_by: date | None = None
) -> SilverReport:
    """Rebuild the silver and quarantine partitions for ``days`` from bronze.

    Bronze is already partitioned by date, so valid rows are only shuffled in very small loads.
    """
    bronze_days = [
        day for day in lake.bronze.days(lake.positions_prefix) if day in days
    ]
    daily_counts = [
        row
        for batch_days in batched(bronze_days, _DAYS_PER_BATCH)
        for row in _overwrite_partitions(
            lake, _read_position_lines(lake, batch_days, landed_by), today
        )
    ]
    return _build_report(
        daily_counts, lake.bronze.nested_folders(lake.positions_prefix, days)
    )


def reload_ranges(lake: Lake, ranges: DataFrame, today: date) -> SilverReport:
    """Reload each account's days from ``start_date`` through ``end_date`` in a single pass.

    The ranges may be backfill requests or ranges proposed for late-arriving files. Other accounts'
    rows are preserved and their lines are not parsed. Watermarks are not updated.
    """
    bronze_days = lake.bronze.days(lake.positions_prefix)
    if not bronze_days:
        return SilverReport([], 0, [], 0)
    reload_keys = explode_ranges_to_days(
        ranges, DayRange(bronze_days[0], bronze_days[-1])
    )
    reload_keys = materialize(reload_keys.select(*ACCOUNT_DAY_KEY).distinct())
    lines = skew_safe_join(
        _read_position_lines(lake, collect_distinct_dates(reload_keys)),
        reload_keys,
        ACCOUNT_DAY_KEY,
        "left_semi",
    )

    with cached(flatten(lines)) as flattened:
        report = _build_report(_collect_daily_counts(flattened))
        run_concurrently(
            lake.spark,
            lambda: lake.silver.merge(
                _build_output_rows(flattened, today), ["account_id"]
            ),
            lambda: lake.quarantine.merge(
                flattened, ["account_id"], keep=isnotnull("reason")
            ),
        )
    if report.rows:
        lake.register(SILVER_TABLE, report.days)
    return report


def add_files(lake: Lake, files: DataFrame, today: date) -> DataFrame:
    """Append the lines of landed files to silver and return their (account, day) keys.

    External files are written to bronze first so that a later reload of their day includes them.
    Data already in bronze, silver or quarantine is skipped, so the operation is idempotent.
    """
    # Every action on a micro-batch reads all file bodies, regardless of the columns selected.
    listing = materialize(
        filter_dataset_files(files, POSITIONS).select(*FILE_COLUMNS, "ingested_date")
    )
    with cached(flatten(extract_position_lines(files))) as flattened:
        valid_rows = _build_output_rows(flattened, today)
        rejects = get_rejected_lines(flattened)
        rebalance = not can_write_without_shuffle(valid_rows, lake.silver.partition_by)
        if IN_BRONZE_COLUMN not in files.columns:
            import_files(lake, files, [POSITIONS], listing=listing, rejects=rejects)
        insert_result, _ = run_concurrently(
            lake.spark,
            lambda: lake.silver.insert_missing(
                valid_rows, _LINE_KEY, cache=False, rebalance=rebalance
            ),
            lambda: lake.quarantine.insert_missing(rejects, _LINE_KEY),
        )
    if insert_result.partitions:
        lake.register(SILVER_TABLE, insert_result.partitions)
    return listing.select(*ACCOUNT_DAY_KEY)


def import_history(lake: Lake, snapshots: DataFrame) -> None:
    """Import externally flattened snapshots, overwriting the matching date partitions.

    Missing columns are set to null, and null account IDs default to ``lake.plain_account_id``.
    """
    aligned_rows = create_empty_df(lake.spark, lake.silver.schema).unionByName(
        snapshots, allowMissingColumns=True
    )
    aligned_rows = aligned_rows.select(*lake.silver.schema).fillna(
        {"account_id": lake.plain_account_id}
    )
    lake.silver.overwrite(
        repartition_for_write(aligned_rows, lake.silver.partition_by), rebalance=False
    )
    lake.register(SILVER_TABLE, lake.silver.partitions())


def quarantine_files(lake: Lake, files: DataFrame) -> None:
    """Quarantine unloadable position lines in ``files``, including those in unexpected folders."""
    lake.quarantine.insert_missing(find_unloadable_lines(files), _LINE_KEY)


def deduplicate(lake: Lake, snapshots: DataFrame) -> None:
    """Overwrite the matching ``distinct_silver`` partitions with deduplicated ``snapshots``.

    The silver table itself retains the duplicates.
    """
    lake.distinct_silver.overwrite(distinct_snapshots(snapshots), rebalance=False)


def _overwrite_partitions(lake: Lake, lines: DataFrame, today: date) -> list[Row]:
    with cached(flatten(repartition_if_small(lines))) as flattened:
        daily_counts = _collect_daily_counts(flattened)
        loaded_days = {row.ingested_date for row in daily_counts if row.rows}
        quarantined_days = {row.ingested_date for row in daily_counts if row.rejects}

        def write_quarantine() -> None:
            if quarantined_days:
                lake.quarantine.overwrite(get_rejected_lines(flattened))
            lake.quarantine.overwrite_with_nothing(loaded_days - quarantined_days)

        def write_silver() -> None:
            if loaded_days:
                lake.silver.overwrite(
                    _build_output_rows(flattened, today), rebalance=False
                )
                lake.register(SILVER_TABLE, loaded_days)

        run_concurrently(lake.spark, write_silver, write_quarantine)
    return daily_counts


def _write_load_warnings(lake: Lake, days: DayRange, landed_by: date | None) -> None:
    lines = _read_position_lines(lake, days, landed_by)
    snapshots = lake.silver.read(days)
    misplaced_bronze_files = lake.bronze.misplaced_files(
        lake.positions_prefix, POSITIONS, days
    )
    file_warnings = misplaced_files(
        lake.stray_files.read().unionByName(misplaced_bronze_files)
    )
    file_warnings = file_warnings.filter(isnull("ingested_date") | days.covers())
    data_warnings = find_days_without_data(lines, snapshots).union(
        find_missing_fields(lines, snapshots)
    )
    lake.load_warnings.overwrite(data_warnings.union(file_warnings))


def _read_position_lines(
    lake: Lake, days: Container[date], landed_by: date | None = None
) -> DataFrame:
    """Read bronze lines under the positions prefix, excluding other datasets that share it."""
    lines = lake.bronze.read(lake.positions_prefix, days)
    if landed_by is not None:
        lines = lines.filter(utc_day("landed_at") <= landed_by)
    return lines.filter(coalesce("dataset", lit(POSITIONS)) == POSITIONS)


def _build_output_rows(flattened: DataFrame, today: date) -> DataFrame:
    return silver_rows(flattened).withColumn("loaded_on", lit(today))


def _collect_daily_counts(flattened: DataFrame) -> list[Row]:
    """Collect daily counts of valid rows, rejected rows and non-null values per numeric column."""
    agg_exprs = ["count_if(reason IS NULL) AS rows", "count(reason) AS rejects"]
    agg_exprs += [f"count({name}) AS {name}" for name in NUMERIC_FIELDS]
    return sorted(
        flattened.groupBy("ingested_date").agg(*map(expr, agg_exprs)).collect()
    )


def _build_report(
    daily_counts: list[Row], nested_folders: Sequence[str] = ()
) -> SilverReport:
    row_count = sum(row.rows for row in daily_counts)
    empty_fields = [
        path
        for name, path in NUMERIC_FIELDS.items()
        if not any(row[name] for row in daily_counts)
    ]
    report = SilverReport(
        days=[row.ingested_date for row in daily_counts if row.rows],
        rows=row_count,
        quarantined_days=[row.ingested_date for row in daily_counts if row.rejects],
        quarantined=sum(row.rejects for row in daily_counts),
        empty_fields=empty_fields if row_count else [],
        nested_folders=list(nested_folders),
    )
    if report.empty_fields:
        logger.warning("No loaded record has a value for %s", report.empty_fields)
    if report.nested_folders:
        logger.warning(
            "Files in these subfolders are not loaded: %s", report.nested_folders
        )
    return report
