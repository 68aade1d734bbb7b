"""Jobs that restore dead-lettered batches to bronze."""

import uuid
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, when, zeroifnull

from foliolake.days import collect_distinct_dates
from foliolake.jobs.silver import reload_days
from foliolake.operators.daily import ACCOUNT_DAY_KEY
from foliolake.operators.distribution import skew_safe_join
from foliolake.operators.lines import is_record
from foliolake.sources.bronze import Bronze
from foliolake.sources.lake import Lake
from foliolake.sources.scratch import materialize

_TARGET_KEY = ["account_id", "file_path"]


def restore_dead_letters(bronze: Bronze, prefix: str) -> DataFrame:
    """Copy a dataset's dead letters to bronze unchanged and return one status row for each.

    A dead letter is ``present`` if its account already has a file at the target path,
    ``superseded`` if a later one has the same target, and ``restored`` otherwise. ``is_in_bronze``
    indicates whether this exact file is now in bronze, from this call or an earlier one.

    Dead letters are not deleted. The call is idempotent: a rerun reports them as ``present``.
    """
    dead_letter_lines = bronze.dead_letters.read(prefix)
    dead_letters = dead_letter_lines.groupBy(
        "file_id", *_TARGET_KEY, "ingested_date"
    ).agg(count_if(is_record(col("line"))).alias("records"))
    bronze_lines = bronze.read(prefix, bronze.dead_letters.days(prefix))
    dead_letters = materialize(
        _with_restore_status(dead_letters, bronze_lines.select("file_id", *_TARGET_KEY))
    )

    files_to_restore = dead_letters.filter("status = 'restored'").select(
        "file_id", *_TARGET_KEY
    )
    if not files_to_restore.isEmpty():
        lines = skew_safe_join(
            dead_letter_lines, files_to_restore, files_to_restore.columns, "left_semi"
        )
        bronze.append(lines, prefix, f"restored-{uuid.uuid4().hex}")
    return dead_letters.withColumnRenamed("file_path", "target_path")


def replay_dead_letters(lake: Lake, today: date) -> DataFrame:
    """Restore dead-lettered positions and reload the affected silver partitions.

    This includes dates that an earlier replay restored but failed to load. Returns the dead letters
    with ``day_rows``, the silver row count for their account and date after the reload. The
    watermark is not changed, so run ``repair_gold`` afterwards.
    """
    dead_letters = restore_dead_letters(lake.bronze, lake.positions_prefix)
    dates = lake.bronze.dead_letters.days(lake.positions_prefix)

    file_key = [*ACCOUNT_DAY_KEY, "file_id"]
    expected_files = dead_letters.filter(
        "status = 'restored' OR (is_in_bronze AND records > 0)"
    )
    missing_files = expected_files.join(
        lake.silver.read(dates).select(*file_key).distinct(), file_key, "left_anti"
    )
    reload_days(lake, collect_distinct_dates(missing_files), today)

    daily_counts = (
        lake.silver.read(dates)
        .groupBy(*ACCOUNT_DAY_KEY)
        .agg(count("*").alias("day_rows"))
    )
    return skew_safe_join(dead_letters, daily_counts, ACCOUNT_DAY_KEY, "left").select(
        "file_id",
        "account_id",
        "target_path",
        "ingested_date",
        "status",
        "records",
        zeroifnull("day_rows").alias("day_rows"),
    )


def _with_restore_status(dead_letters: DataFrame, bronze_files: DataFrame) -> DataFrame:
    files = materialize(
        dead_letters.unionByName(bronze_files, allowMissingColumns=True)
        .groupBy("file_id", *_TARGET_KEY)
        .agg(
            F.max("ingested_date").alias("ingested_date"),
            F.max("records").alias("records"),
            expr("bool_or(records IS NULL) AS has_landed"),
        )
    )
    targets = files.groupBy(*_TARGET_KEY).agg(
        F.max("file_id").alias("newest"), bool_or("has_landed").alias("is_taken")
    )
    status = (
        when(col("is_taken"), "present")
        .when(col("file_id") < col("newest"), "superseded")
        .otherwise("restored")
    )
    return skew_safe_join(
        files.filter("records IS NOT NULL"), targets, _TARGET_KEY
    ).select(
        *dead_letters.columns,
        status.alias("status"),
        (col("has_landed") | (status == "restored")).alias("is_in_bronze"),
    )
