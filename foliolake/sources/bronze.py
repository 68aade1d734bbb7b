"""The bronze layer: raw JSON lines, partitioned by dataset and ingestion date.

One file per account and snapshot would produce billions of small files, so batches are packed
into ``PREFIX/ingested_date=DAY/batch=NAME/part-*.gz``. These are compressed JSON Lines files that
any JSON reader can load and that preserve every raw line byte for byte; see ``packed_lines``.

Plain files (one snapshot per file, one record per line) are also supported. Single-account
collectors write them directly to ``PREFIX/YYYY/MM/DD/`` or ``PREFIX/ingested_date=DAY/``.
"""

import re
import uuid
from collections.abc import Container, Iterable
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    posexplode,
    regexp_replace,
    split,
    url_decode,
    xxhash64,
)

from foliolake import schemas
from foliolake.functions.paths import (
    DATE_PARTITION_PATTERN,
    DEAD_LETTER_PREFIX,
    extract_date_from_path,
)
from foliolake.sources import filesystem
from foliolake.sources.inputs import create_empty_df
from foliolake.sources.packed_lines import pack, unpack, unpack_first_lines
from foliolake.sources.scratch import materialize

# Flags streamed files that are already stored in bronze.
IN_BRONZE_COLUMN = "is_in_bronze"
# Key columns that identify a line's source file.
FILE_COLUMNS = ["file_id", "account_id", "file_path"]

_DAY_GLOBS = ("[0-9][0-9][0-9][0-9]/[0-9][0-9]/[0-9][0-9]", "ingested_date=????-??-??")
_PLAIN_FILE_PATTERN = rf"{DATE_PARTITION_PATTERN}/[^/]+\z"
_WHOLE_FILE_READ_OPTIONS = {"wholetext": "true", "recursiveFileLookup": "true"}
# Gzip files are not splittable, so each must be small enough for a single task to read.
_PACKED_FILE_WRITE_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "100000",
}
# Thresholds in bytes between small, medium and large packed files.
_SIZE_CLASSES = (1 << 17, 1 << 21)


def split_lines(files_df: DataFrame) -> DataFrame:
    """Explode ``body`` into one row per line, numbered from 1. Empty files yield one blank line."""
    return (
        files_df.select("*", posexplode(split("body", "\n")).alias("line_no", "line"))
        .withColumn("line_no", col("line_no") + 1)
        .drop("body")
    )


@dataclass(frozen=True)
class Bronze:
    """Bronze reader and writer. Plain files have no account ID and use ``plain_account_id``."""

    spark: SparkSession
    root: str
    plain_account_id: int = 0

    @property
    def dead_letters(self) -> "Bronze":
        """Dead-letter storage for batches that failed to write, with the same layout as bronze."""
        return replace(self, root=filesystem.join(self.root, DEAD_LETTER_PREFIX))

    def folder(self, prefix: str) -> str:
        """Return the folder path for a dataset prefix."""
        if ".." in prefix.split("/"):
            raise ValueError(f"The prefix {prefix!r} leads out of bronze")
        return filesystem.join(self.root, prefix)

    def append(self, lines_df: DataFrame, prefix: str, batch_name: str) -> None:
        """Write a batch of lines to their date partitions, one file per task and day.

        Other batches are never modified. Reusing a ``batch_name`` overwrites the previous
        attempt, so retries are idempotent.
        """
        (
            lines_df.select(
                pack(lines_df), "ingested_date", lit(batch_name).alias("batch")
            )
            .write.mode("overwrite")
            .options(partitionOverwriteMode="dynamic", **_PACKED_FILE_WRITE_OPTIONS)
            .partitionBy("ingested_date", "batch")
            .text(self.folder(prefix), lineSep="\n")
        )

    def add_files(
        self,
        lines_df: DataFrame,
        prefix: str,
        files_df: DataFrame,
        *,
        rebalance: bool = False,
    ) -> None:
        """Append the lines of the given files, skipping files already packed for their date.

        The batch name includes its file ID range, so later calls can skip it without reading it
        if IDs increase over time. Repeated or overlapping calls are safe, even after a partial
        commit. With ``rebalance``, lines are shuffled by date to produce fewer output files.
        """
        id_ranges = (
            files_df.groupBy("ingested_date")
            .agg(F.min("file_id"), F.max("file_id"))
            .collect()
        )
        if not id_ranges:
            return
        min_id = min(row[1] for row in id_ranges)
        max_id = max(row[2] for row in id_ranges)
        folders = (
            filesystem.join(self.folder(prefix), f"ingested_date={row[0]}")
            for row in id_ranges
        )
        batch_paths = [
            batch_path
            for folder in folders
            for batch_path in filesystem.list_folders(self.spark, f"{folder}/batch=*")
            if _may_overlap_id_range(batch_path, min_id, max_id)
        ]
        if batch_paths:
            # Compare file keys first to avoid shuffling the lines when every file is new.
            existing_df = materialize(
                self._files_held_in(prefix, batch_paths).join(
                    files_df, FILE_COLUMNS, "left_semi"
                )
            )
            if not existing_df.isEmpty():
                lines_df = lines_df.join(existing_df, FILE_COLUMNS, "left_anti")
        if rebalance:
            lines_df = lines_df.hint("rebalance", "ingested_date")
        self.append(lines_df, prefix, f"files_{min_id}_{max_id}_{uuid.uuid4().hex}")

    def days(self, prefix: str) -> list[date]:
        """Return the partition dates from both folder layouts in ascending order."""
        return sorted(set(self._day_folders(prefix).values()))

    def days_of_batch(self, prefix: str, batch_name: str) -> list[date]:
        """Return the dates a batch was committed for. Each date's folder appears atomically."""
        pattern = filesystem.join(
            self.folder(prefix), "ingested_date=*", f"batch={batch_name}"
        )
        batch_paths = filesystem.list_folders(self.spark, pattern)
        return [_parse_folder_date(folder.rpartition("/")[0]) for folder in batch_paths]

    def read(self, prefix: str, days: Container[date] | None = None) -> DataFrame:
        """Read the lines for ``days`` (default: all), taking ``ingested_date`` from the folder.

        Only the selected partitions' files are listed, and missing partitions are skipped. Lines
        from plain files have a null dataset. Plain files that are already packed are not duplicated.
        """
        packed_folders, plain_folders = self._contents(prefix, days)
        lines_df = create_empty_df(self.spark, schemas.DATED_LINE_SCHEMA)
        if packed_folders:
            lines_df = lines_df.union(
                self._packed_lines(
                    prefix, [f"{folder}/batch=*" for folder in packed_folders]
                )
            )
        if plain_folders:
            files_df = self._not_held_in(
                packed_folders, self._files_in(plain_folders, prefix), prefix
            )
            files_df = files_df.withColumn("dataset", lit(None).cast("string"))
            lines_df = lines_df.union(
                split_lines(files_df).select(*schemas.DATED_LINE_SCHEMA)
            )
        return lines_df

    def plain_files(self, prefix: str, days: Container[date]) -> DataFrame:
        """Read plain files for ``days``, packed or not, as landed files with ``ingested_date``."""
        _, plain_folders = self._contents(prefix, days)
        if not plain_folders:
            return create_empty_df(
                self.spark, schemas.LANDED_FILE_SCHEMA | {"ingested_date": "date"}
            )
        return self._files_in(plain_folders, prefix)

    def not_yet_packed(
        self, files_df: DataFrame, prefix: str, days: Container[date]
    ) -> DataFrame:
        """Filter out the plain files that ``add_files`` has already packed for ``days``."""
        packed_folders, _ = self._contents(prefix, days)
        return self._not_held_in(packed_folders, files_df, prefix)

    def read_all(self, prefixes: Iterable[str]) -> DataFrame:
        """Read and union all partitions of the given datasets."""
        dataset_dfs = map(self.read, sorted(set(prefixes)))
        return reduce(
            DataFrame.union,
            dataset_dfs,
            create_empty_df(self.spark, schemas.DATED_LINE_SCHEMA),
        )

    def watch(
        self, prefix: str, dataset: str, max_bytes_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the plain files arriving under ``prefix`` as landed files of ``dataset``."""
        reader = self.spark.readStream.format("text").options(
            **_WHOLE_FILE_READ_OPTIONS
        )
        if max_bytes_per_batch is not None:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        files_df = self._as_landed(
            reader.load(self.folder(prefix)), prefix, f"{dataset}/"
        )
        return files_df.withColumn(IN_BRONZE_COLUMN, lit(True))

    def nested_folders(self, prefix: str, days: Container[date]) -> list[str]:
        """List non-batch subfolders of the given date partitions. Regular reads skip them."""
        return [
            subfolder
            for folder, day in self._day_folders(prefix).items()
            if day in days
            for subfolder in filesystem.list_folders(self.spark, f"{folder}/[!._]*")
            if not subfolder.rpartition("/")[2].startswith("batch=")
        ]

    def misplaced_files(
        self, prefix: str, dataset: str, days: Container[date]
    ) -> DataFrame:
        """Read plain files in ``nested_folders`` or outside any date partition as landed files."""
        root = self.folder(prefix)
        day_folders = self._day_folders(prefix)
        paths = self.nested_folders(prefix, days)
        pending_folders = [root]
        while pending_folders:
            for path in filesystem.entries(
                self.spark, f"{pending_folders.pop()}/[!._]*"
            ):
                if path not in day_folders:
                    contains_partition = any(
                        folder.startswith(f"{path}/") for folder in day_folders
                    )
                    (pending_folders if contains_partition else paths).append(path)
        if not paths:
            return create_empty_df(self.spark, schemas.LANDED_FILE_SCHEMA)
        reader = self.spark.read.format("text").options(**_WHOLE_FILE_READ_OPTIONS)
        text_df = reader.load([filesystem.escape_glob(path) for path in paths])
        return self._as_landed(text_df, prefix, f"{dataset}/", matching="")

    def _day_folders(self, prefix: str) -> dict[str, date]:
        date_by_folder = {}
        for pattern in _DAY_GLOBS:
            for folder in filesystem.list_folders(
                self.spark, f"{self.folder(prefix)}/{pattern}"
            ):
                with suppress(ValueError):
                    date_by_folder[folder] = _parse_folder_date(folder)
        return date_by_folder

    def _packed_lines(self, prefix: str, batch_paths: list[str]) -> DataFrame:
        return unpack(self._packed_texts(prefix, batch_paths), "ingested_date")

    def _files_held_in(self, prefix: str, batch_paths: list[str]) -> DataFrame:
        return unpack_first_lines(self._packed_texts(prefix, batch_paths)).select(
            *FILE_COLUMNS
        )

    def _packed_texts(self, prefix: str, batch_paths: list[str]) -> DataFrame:
        """Read packed batches with one scan per file size class, each opening only its own files.

        Spark assigns small files to tasks by file count, largest first. In a single scan, the many
        small files of late-arriving data would occupy most tasks and skew nearly all lines to a few.
        """
        reader = self.spark.read.schema(
            "value string, ingested_date date, batch string"
        )
        text_df = reader.option("basePath", self.folder(prefix)).text(
            batch_paths, lineSep="\n"
        )
        file_size, (lower_bound, upper_bound) = (
            col("_metadata.file_size"),
            _SIZE_CLASSES,
        )
        size_filters = (
            file_size > upper_bound,
            file_size.between(lower_bound, upper_bound),
            file_size < lower_bound,
        )
        scans = (
            text_df.filter(size_filter).select(*text_df.columns)
            for size_filter in size_filters
        )
        return reduce(DataFrame.union, scans)

    def _contents(
        self, prefix: str, days: Container[date] | None
    ) -> tuple[list[str], list[str]]:
        """Return the date folders containing packed batches and those containing other entries."""
        packed_folders, plain_folders = [], []
        for folder, day in self._day_folders(prefix).items():
            if days is None or day in days:
                batch_count = filesystem.count(self.spark, f"{folder}/batch=*")
                if batch_count:
                    packed_folders.append(folder)
                if filesystem.count(self.spark, f"{folder}/[!._]*") > batch_count:
                    plain_folders.append(folder)
        return packed_folders, plain_folders

    def _not_held_in(
        self, folders: list[str], files_df: DataFrame, prefix: str
    ) -> DataFrame:
        """Exclude packed files by account and path, since plain file IDs change if the lake moves."""
        patterns = (f"{folder}/batch=files_*" for folder in folders)
        batch_paths = [
            pattern for pattern in patterns if filesystem.count(self.spark, pattern)
        ]
        if not batch_paths:
            return files_df
        existing_df = self._files_held_in(prefix, batch_paths)
        return files_df.join(existing_df, ["account_id", "file_path"], "left_anti")

    def _files_in(self, folders: list[str], prefix: str) -> DataFrame:
        text_df = (
            self.spark.read.format("text")
            .options(**_WHOLE_FILE_READ_OPTIONS)
            .load(folders)
        )
        files_df = self._as_landed(text_df, prefix, prefix)
        return files_df.withColumn(
            "ingested_date", extract_date_from_path("file_path", _PLAIN_FILE_PATTERN)
        )

    def _as_landed(
        self,
        text_df: DataFrame,
        prefix: str,
        output_prefix: str,
        matching: str = _PLAIN_FILE_PATTERN,
    ) -> DataFrame:
        """Return landed files whose relative path matches ``matching``. Others are never opened."""
        folder = filesystem.qualify_path(self.spark, self.folder(prefix))
        depth = sum(1 for segment in folder.split("/") if segment)
        # Spark returns the path as a URI, where "+" is literal and must not decode to a space.
        path = url_decode(F.replace("_metadata.file_path", lit("+"), lit("%2B")))
        relative_path = regexp_replace(path, rf"\A(?:[^/]+/+){{{depth}}}", "")
        file_path = concat(lit(output_prefix), relative_path)
        return text_df.filter(relative_path.rlike(rf"\A{matching}")).select(
            xxhash64(path).alias("file_id"),
            lit(self.plain_account_id).cast("bigint").alias("account_id"),
            file_path.alias("file_path"),
            col("_metadata.file_modification_time").alias("landed_at"),
            col("value").alias("body"),
        )


def _may_overlap_id_range(batch_path: str, min_id: int, max_id: int) -> bool:
    match = re.search(r"/batch=files_(-?\d+)_(-?\d+)_[0-9a-f]{32}$", batch_path)
    return not match or (int(match[1]) <= max_id and min_id <= int(match[2]))


def _parse_folder_date(folder: str) -> date:
    return date.fromisoformat(folder[-10:].replace("/", "-"))
