"""Ingest API responses and collected files into the bronze layer."""

import logging
import re
import time
import uuid
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    lit,
    md5,
    when,
    xxhash64,
)

from foliolake.concurrency import run_concurrently
from foliolake.functions.aggregates import total
from foliolake.functions.dates import utc_day
from foliolake.functions.paths import COLLECTED_DATASETS
from foliolake.operators.distribution import repartition_if_small
from foliolake.operators.lines import (
    filter_dataset_files,
    filter_dead_letter_files,
    flag_record_lines,
    stray_files,
)
from foliolake.operators.payloads import (
    OK,
    bronze_lines,
    validate_shapes,
    encode,
    route_responses,
)
from foliolake.sources.bronze import Bronze, split_lines
from foliolake.sources.lake import Lake
from foliolake.sources.scratch import cached

logger = logging.getLogger(__name__)

_WRITE_FAILURES = (Py4JJavaError, PySparkException)
_RESPONSE_KEY = ["dataset", "response_id"]


@dataclass(frozen=True)
class DatasetReport:
    """Ingestion metrics and the write error, if any, for one registered dataset."""

    responses: int
    rejected: int
    records: int
    write_seconds: float
    error: str | None = None


@dataclass(frozen=True)
class IngestReport:
    """Counts and durations per dataset, and totals that include unregistered datasets."""

    batch: str
    datasets: dict[str, DatasetReport]
    responses: int
    rejected: int
    records: int
    duration_seconds: float


class BronzeWriteError(RuntimeError):
    """Bronze refused a write. The records are safe under ``dead-letters/``."""

    def __init__(self, report: IngestReport):
        errors = {
            name: result.error
            for name, result in report.datasets.items()
            if result.error
        }
        super().__init__(f"Batch {report.batch} was saved as dead letters: {errors}")
        self.report = report


def ingest(
    lake: Lake, responses: DataFrame, registry: DataFrame, batch: str | None = None
) -> IngestReport:
    """Write valid responses to bronze and quarantine the invalid ones.

    Output is JSON lines with ingestion metadata, partitioned by dataset and UTC date.

    Each response is ingested once: those with a receipt from another batch are skipped. Receipts
    are written last, so an interrupted run must be retried with the same ``batch`` name. The
    default name is derived from the response IDs, so rerunning the same input counts as a retry.
    A retry overwrites the previous attempt and is rejected if it omits any of that attempt's
    responses.

    If a dataset's write fails, its lines go to ``dead-letters/``, the other datasets are still
    written, and ``BronzeWriteError`` is raised at the end. Dead letters reach bronze only through
    a replay, never a retry, so running both does not create duplicates.
    """
    start_time = time.monotonic()
    batch = _resolve_batch_name(batch, responses.select("response_id"))
    is_rejected = col("verdict") != OK
    checked = encode(
        validate_shapes(route_responses(_unseen(lake, responses, batch), registry))
    )

    with cached(
        checked.withColumn("payload", when(is_rejected, col("payload")))
    ) as checked:
        counts = _counts_by_dataset(checked)
        registered_counts = [row for row in counts if row.dataset is not None]
        rejected = checked.filter(is_rejected).withColumnRenamed("verdict", "reason")
        _, *results = run_concurrently(
            lake.spark,
            partial(lake.rejected_responses.insert_missing, rejected, ["response_id"]),
            *(
                partial(_ingest_dataset, lake.bronze, checked, row, batch)
                for row in registered_counts
            ),
        )
        lake.receipts.insert_missing(
            checked.withColumn("batch", lit(batch)), ["response_id"]
        )

    report = IngestReport(
        batch,
        datasets={
            row.dataset: result
            for row, result in zip(registered_counts, results, strict=True)
        },
        responses=sum(row.responses for row in counts),
        rejected=sum(row.rejected for row in counts),
        records=sum(row.records for row in counts),
        duration_seconds=_seconds_since(start_time),
    )
    logger.info("Ingested %s", report)
    if any(result.error for result in results):
        raise BronzeWriteError(report)
    return report


def import_files(
    lake: Lake,
    files: DataFrame,
    datasets: Sequence[str] = COLLECTED_DATASETS,
    *,
    listing: DataFrame | None = None,
    rejects: DataFrame | None = None,
) -> None:
    """Write collected files to bronze date partitions without modifying their lines.

    Files already in bronze are skipped, so the same table can be reimported as it grows.

    A caller that has already read the files can avoid recomputation by passing ``listing`` (the
    file metadata without bodies) and ``rejects`` (all non-blank lines that are not records).
    """
    _write_partitioned_files(lake, lake.bronze, files, datasets, listing, rejects)


def import_dead_letters(
    lake: Lake, files: DataFrame, datasets: Sequence[str] = COLLECTED_DATASETS
) -> None:
    """Lay the dead letters among collected files out under ``dead-letters/``, each once."""
    _write_partitioned_files(
        lake, lake.bronze.dead_letters, filter_dead_letter_files(files), datasets
    )


def import_undated_files(lake: Lake, files: DataFrame) -> None:
    """Record undated positions files for load warnings, skipping those already recorded."""
    lake.stray_files.insert_missing(stray_files(files), ["file_id"])


def _write_partitioned_files(
    lake: Lake,
    zone: Bronze,
    files: DataFrame,
    datasets: Sequence[str],
    listing: DataFrame | None = None,
    rejects: DataFrame | None = None,
) -> None:
    listing = files if listing is None else listing
    for dataset in datasets:
        dataset_files = repartition_if_small(
            filter_dataset_files(files, dataset), "ingested_date"
        )
        lines = (
            split_lines(dataset_files)
            if rejects is None
            else flag_record_lines(dataset_files, rejects)
        )
        zone.add_files(
            lines, lake.prefix_of(dataset), filter_dataset_files(listing, dataset)
        )


def _unseen(lake: Lake, responses: DataFrame, batch: str) -> DataFrame:
    """Deduplicate responses and drop those already ingested by another batch.

    Duplicates share an ingestion date, so only the receipts for the input's dates are checked.
    """
    dated_responses = responses.withColumn("ingested_date", utc_day("fetched_at"))
    # Putting dataset first in the key clusters its rows, so each write can skip other datasets.
    deduplicated = dated_responses.dropDuplicates(_RESPONSE_KEY)
    if not lake.receipts.exists():
        return deduplicated
    extent = lake.receipts.extent_of(dated_responses, "response_id")
    batch_receipts = lake.receipts.read(extent.partitions).filter(col("batch") == batch)
    if not batch_receipts.join(responses, _RESPONSE_KEY, "left_anti").isEmpty():
        raise ValueError(
            f"Batch {batch} holds responses that this input lacks; use another name"
        )
    other_batch_receipts = lake.receipts.read_within(extent).filter(
        col("batch") != batch
    )
    return deduplicated.join(other_batch_receipts, _RESPONSE_KEY, "left_anti")


def _counts_by_dataset(checked: DataFrame) -> list[Row]:
    """Collect response, rejection and record counts per dataset.

    Unregistered datasets are grouped under a null name, so the registry size bounds the result.
    """
    dataset_name = when(col("prefix").isNotNull(), col("dataset"))
    counts = checked.groupBy(dataset_name.alias("dataset"), "prefix").agg(
        count("*").alias("responses"),
        count_if(col("verdict") != OK).alias("rejected"),
        total(array_size("lines")).alias("records"),
    )
    return sorted(counts.collect(), key=lambda row: row.dataset or "")


def _ingest_dataset(
    bronze: Bronze, checked: DataFrame, counts: Row, batch: str
) -> DatasetReport:
    start_time, error = time.monotonic(), None
    if counts.records:
        lines = bronze_lines(checked.filter(col("dataset") == counts.dataset))
        lines = lines.hint("rebalance", "ingested_date").withColumn(
            "is_record", lit(True)
        )
        error = _write_or_dead_letter(
            bronze, lines, counts.prefix, _dataset_batch_name(batch, counts.dataset)
        )
    write_seconds = _seconds_since(start_time)
    return DatasetReport(
        counts.responses, counts.rejected, counts.records, write_seconds, error
    )


def _write_or_dead_letter(
    bronze: Bronze, lines: DataFrame, prefix: str, batch: str
) -> str | None:
    """Write lines to bronze, falling back to dead letters. Return the error message, if any.

    A commit can fail between date partitions, and a batch can be retried. A date already written
    to one destination is excluded from the other, so no line ends up in both.
    """

    def exclude_days_written_to(zone: Bronze) -> DataFrame:
        return lines.filter(
            ~col("ingested_date").isin(zone.days_of_batch(prefix, batch))
        )

    try:
        bronze.append(exclude_days_written_to(bronze.dead_letters), prefix, batch)
        return None
    except _WRITE_FAILURES as exc:
        reason = str(getattr(exc, "java_exception", exc)).splitlines()[0]
    logger.error(
        "Writing %s failed, saving dead letters: %s", bronze.folder(prefix), reason
    )

    unwritten_lines = lines
    with suppress(*_WRITE_FAILURES):
        unwritten_lines = exclude_days_written_to(bronze)
    bronze.dead_letters.append(unwritten_lines, prefix, batch)
    return reason


def _resolve_batch_name(batch: str | None, keys: DataFrame) -> str:
    """Validate and return the batch name, defaulting to an order-independent hash of ``keys``."""
    if batch is None:
        checksum = total(xxhash64(*keys.columns).cast("decimal(38)"))
        return keys.agg(md5(checksum.cast("string"))).first()[0]
    if not re.fullmatch(r"[\w-]+", batch, re.ASCII):
        raise ValueError(
            f"A batch name takes only letters, digits, _ and -, not {batch!r}"
        )
    return batch


def _dataset_batch_name(batch: str, dataset: str) -> str:
    """Return a dataset-specific batch name, since two datasets may share a prefix."""
    return f"{batch}-{uuid.uuid5(uuid.NAMESPACE_OID, dataset).hex[:8]}"


def _seconds_since(start_time: float) -> float:
    return round(time.monotonic() - start_time, 2)
