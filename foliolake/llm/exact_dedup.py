"""Streaming exact deduplication, with state covering every text seen so far.

Spark keeps the state on disk in RocksDB and never expires it. For each digest, the state stores
the first document's id and a locator (source file and row index), but not the text itself.
A later document with the same digest is a candidate duplicate. Both texts are then fetched by
locator and compared in full, so a hash collision can never merge different texts.

Texts are compared after collapsing each run of spaces, tabs and line breaks to a single space.
Null is treated as empty. Input files must not be moved, since locators reference them.
"""

import posixpath
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    current_timestamp,
    explode,
    isnull,
    lit,
    regexp_replace,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.streaming import StreamingQuery

from foliolake.llm.selection import prefilter_by_keys, null_safe_anti_join
from foliolake.operators.distribution import skew_safe_join
from foliolake.sources import filesystem
from foliolake.sources.inputs import create_empty_df, read_parquet
from foliolake.sources.scratch import cached, materialize, make_scratch_path
from foliolake.streaming.runner import Runner, read_inbox

_TEXT_SCHEMA = {"doc_id": "bigint", "text": "string"}
_OCCURRENCE_SCHEMA = {
    "doc_id": "bigint",
    "locator": "struct<file: string, row: bigint>",
    "digest": "binary",
    "first_id": "bigint",
    "colliding_text": "string",
}
_STATE_STORE_CONF = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Share one cache across an executor's state stores, regardless of its partition count.
    "rocksdb.boundedMemoryUsage": "true",
    # Otherwise each partition's state store preallocates megabytes of disk even when empty.
    "rocksdb.allowFAllocate": "false",
    "rocksdb.trackTotalNumberOfRows": "false",
}


def normalise_whitespace(text: str) -> Column:
    """Collapse each run of whitespace to one space. The pattern skips single spaces."""
    return regexp_replace(coalesce(text, lit("")), r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")


def sha256(text: Column) -> Column:
    """Return the binary SHA-256 digest of the UTF-8 encoded text."""
    return unhex(sha2(text, 256))


@dataclass(frozen=True)
class Deduplicator:
    """Incrementally deduplicate ``source``, a Parquet file or folder with ``doc_id`` and ``text``.

    The checkpoint and results are stored in ``folder``, from which a new instance resumes. If
    ``max_bytes_per_batch`` is unset, each micro-batch processes all available files.
    """

    spark: SparkSession
    source: str
    folder: str
    max_bytes_per_batch: int | None = None
    digest: Callable[[Column], Column] = sha256

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Process the available files and stop, or poll for new files every ``interval``."""
        parent, name = posixpath.split(self.source.rstrip("/"))
        # Use a glob because the file stream source rejects a plain path to a single file.
        pattern = posixpath.join(parent, f"{{{name}}}")
        texts = read_inbox(self.spark, pattern, _TEXT_SCHEMA, self.max_bytes_per_batch)
        document = struct("doc_id", _row_locator(texts)).alias("document")
        digest = self.digest(normalise_whitespace("text")).alias("digest")
        # Both branches below reuse this shuffle, so each text is hashed only once.
        hashed_docs = texts.select(document, digest).repartition("document")
        # The timestamp is fixed per batch and stable on replay, so the earliest batch always wins.
        state = (
            hashed_docs.withColumn("seen_at", current_timestamp())
            .groupBy("digest")
            .agg(F.min(struct("seen_at", "document"))["document"].alias("first"))
        )
        events = hashed_docs.unionByName(state, allowMissingColumns=True)
        with _use_rocksdb_state_store(self.spark):
            return Runner(self._path("checkpoint"), interval).start(
                events, self._record
            )

    def catch_up(self) -> "Deduplicator":
        """Process all available files and wait for completion."""
        self.start().awaitTermination()
        return self

    def groups(self) -> DataFrame:
        """Return one row per processed document, with its duplicate group.

        ``keep_id`` is the group's smallest ``doc_id``, regardless of arrival order. ``first_id`` is
        the first id seen with that digest and never changes. Exactly one row per group is
        ``kept``, even if rows are repeated; null ids rank last.
        """
        occurrences = self._sightings()
        group_keys = ["digest", "colliding_text"]
        canonical_docs = occurrences.groupBy(*group_keys).agg(
            F.min(struct(isnull("doc_id"), "doc_id", "locator")).alias("keeper"),
            count("*").alias("group_size"),
        )
        return skew_safe_join(occurrences, canonical_docs, group_keys).select(
            "doc_id",
            col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (col("locator") == col("keeper.locator")).alias("kept"),
            "digest",
            "first_id",
            "locator",
        )

    def distinct_documents(self) -> DataFrame:
        """Return the deduplicated source rows with all columns. Call ``catch_up`` first."""
        duplicates = self.groups().filter("NOT kept").select("locator")
        documents = self.spark.read.parquet(self.source)
        return null_safe_anti_join(documents, duplicates, [_row_locator(documents)])

    def _record(self, events: DataFrame, batch_id: int) -> None:
        """Verify a batch's candidates and write its occurrences, overwriting them on replay."""
        with cached(events):
            first_seen = events.filter("first IS NOT NULL").select("digest", "first")
            occurrences = events.filter("first IS NULL").select("document.*", "digest")
            occurrences = materialize(
                skew_safe_join(occurrences, first_seen, ["digest"])
            )
        candidates = occurrences.filter("locator != first.locator")
        candidates = candidates.select(
            "locator", col("first.locator").alias("first_locator")
        )
        (
            occurrences.join(self._collisions(candidates), "locator", "left")
            .withColumn("first_id", col("first.doc_id"))
            .select(*_OCCURRENCE_SCHEMA)
            .write.parquet(self._path(f"sightings/batch={batch_id}"), mode="overwrite")
        )

    def _collisions(self, candidates: DataFrame) -> DataFrame:
        """Return candidates whose text differs from the first seen, with it as a grouping key."""
        locators = candidates.select(
            explode(array("locator", "first_locator")).alias("locator")
        )
        files = [
            row.file for row in locators.select("locator.file").distinct().collect()
        ]
        source_df = read_parquet(self.spark, self.source, _TEXT_SCHEMA)
        source_df = source_df.select(_row_locator(source_df), "text").filter(
            col("locator.file").isin(files)
        )
        texts = prefilter_by_keys(source_df, locators, col("locator")).withColumn(
            "text", normalise_whitespace("text")
        )
        texts, text_pairs = materialize(texts), candidates
        for locator_col, text_col in (
            ("locator", "text"),
            ("first_locator", "first_text"),
        ):
            text_lookup = prefilter_by_keys(
                texts, candidates.select(locator_col), col("locator")
            ).toDF(locator_col, text_col)
            text_pairs = skew_safe_join(
                text_pairs, text_lookup.hint("merge"), [locator_col], "left"
            )
        collisions = text_pairs.filter("NOT text <=> first_text")
        return collisions.select("locator", col("text").alias("colliding_text"))

    def _sightings(self) -> DataFrame:
        if not filesystem.exists(self.spark, self._path("sightings")):
            return create_empty_df(self.spark, _OCCURRENCE_SCHEMA)
        return read_parquet(
            self.spark, self._path("sightings"), _OCCURRENCE_SCHEMA
        ).select(*_OCCURRENCE_SCHEMA)

    def _path(self, name: str) -> str:
        return filesystem.join(self.folder, name)


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest ``doc_id`` and all its columns.

    A plain Parquet scan is streamed in place. Any other input is first staged in the shared
    scratch folder so that its rows have locators. Empty input produces empty output.
    """
    spark = documents.sparkSession
    scratch_dir = make_scratch_path(documents.sparkSession)
    source = _get_parquet_scan_path(documents)
    if source is None:
        source = filesystem.join(scratch_dir, "documents")
        documents.write.parquet(source)
    return Deduplicator(spark, source, scratch_dir).catch_up().distinct_documents()


def _get_parquet_scan_path(df: DataFrame) -> str | None:
    """Return the source file or folder if ``df`` is a plain Parquet scan, otherwise None."""
    files = [unquote(file) for file in df.inputFiles()]
    folders = {posixpath.dirname(file) for file in files}
    if len(folders) != 1 or not all(file.endswith(".parquet") for file in files):
        return None
    is_part_file = posixpath.basename(files[0]).startswith("part-")
    uri = folders.pop() if is_part_file or len(files) > 1 else files[0]
    candidate_paths = [uri, urlsplit(uri).path] if uri.startswith("file:") else [uri]
    read = df.sparkSession.read.schema(df.schema).parquet
    return next(
        (path for path in candidate_paths if df.sameSemantics(read(path))), None
    )


def _row_locator(scan: DataFrame) -> Column:
    metadata = scan.metadataColumn("_metadata")
    return struct(
        metadata.file_path.alias("file"), metadata.row_index.alias("row")
    ).alias("locator")


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily override the session config so new streams use the RocksDB state store."""
    overrides = {
        f"spark.sql.streaming.stateStore.{key}": value
        for key, value in _STATE_STORE_CONF.items()
    }
    previous_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
