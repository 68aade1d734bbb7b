"""Detect duplicate or missing data caused by deliveries that look valid individually."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    sha2,
    size,
    split,
    struct,
    unhex,
)

from foliolake.functions.columns import prevent_inlining
from foliolake.functions.json_text import parse_json_object
from foliolake.functions.paths import POSITIONS
from foliolake.operators.daily import ACCOUNT_DAY_KEY
from foliolake.operators.distribution import skew_safe_join
from foliolake.operators.lines import filter_dataset_files, is_blank, is_record
from foliolake.operators.payloads import route_responses
from foliolake.sources.scratch import materialize

NEXT_PAGE_FIELD = "nextPage"


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Find positions files that duplicate the body of an earlier file for the same account and day.

    Silver does not deduplicate, so each duplicate adds its non-blank ``lines`` again. File bodies
    are hashed so that only their digests are shuffled.
    """
    line_count = size(F.filter(split("body", "\n"), lambda line: ~is_blank(line)))
    digests = materialize(
        filter_dataset_files(files, POSITIONS).select(
            "file_id",
            *ACCOUNT_DAY_KEY,
            "file_path",
            "landed_at",
            line_count.alias("lines"),
            unhex(sha2("body", 256)).alias("digest"),
        )
    ).filter("lines > 0")
    dedup_key = [*ACCOUNT_DAY_KEY, "digest"]
    earliest_file_id = F.min(struct("landed_at", "file_id"))["file_id"]
    originals = (
        digests.groupBy(*dedup_key)
        .agg(earliest_file_id.alias("original_file_id"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    return (
        skew_safe_join(digests, originals, dedup_key)
        .filter("file_id != original_file_id")
        .select("file_id", *ACCOUNT_DAY_KEY, "file_path", "original_file_id", "lines")
    )


def find_partial_envelopes(
    responses: DataFrame, registry: DataFrame, next_page_field: str = NEXT_PAGE_FIELD
) -> DataFrame:
    """Find paginated response envelopes that reference a next page.

    Ingestion does not follow pagination, so the remaining pages are missing from bronze.
    """
    envelope = parse_json_object("payload", f"struct<`{next_page_field}`: string>")
    return (
        route_responses(responses, registry)
        .filter("declared_shape = 'items'")
        .withColumn("next_page", prevent_inlining(envelope[next_page_field]))
        .filter("next_page != ''")
        .select("response_id", "account_id", "dataset", "fetched_at", "next_page")
        .distinct()
    )


def reconcile_row_counts(lines: DataFrame, silver: DataFrame) -> DataFrame:
    """Count bronze record lines, their source files and silver rows per account and day.

    The line and row counts match when no line was dropped or loaded twice.
    """
    bronze_counts = (
        lines.filter(is_record(col("line")))
        .groupBy(*ACCOUNT_DAY_KEY)
        .agg(count_distinct("file_id").alias("files"), count("*").alias("bronze_lines"))
    )
    silver_counts = silver.groupBy(*ACCOUNT_DAY_KEY).agg(
        count("*").alias("silver_rows")
    )
    return bronze_counts.join(silver_counts, list(ACCOUNT_DAY_KEY), "full").fillna(0)
