"""Keyed merge-on-read tables for streaming upserts.

The cost of rewriting a partition depends on its size, however small the batch. Instead, each batch
appends its rows with a new version and readers select the latest version per key. A partition is
compacted only once changes make up a significant share of it, which bounds write amplification.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, isnotnull, lit, max_by, struct, zeroifnull

from foliolake.operators.distribution import broadcast_if_small, skew_safe_join
from foliolake.sources.scratch import materialize
from foliolake.sources.tables import PartitionedTable

VERSIONS_BEFORE_COMPACTION = 32
_COMPACTION_CHANGE_RATIO = 0.1


@dataclass(frozen=True)
class ChangeTable:
    """A versioned table backed by ``layout``, with one current row per non-null ``keys`` value."""

    layout: PartitionedTable
    keys: Sequence[str]

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read all current rows, or only those matching ``keys_df`` on the key columns it has.

        Files outside the range of its first column are skipped, and other keys are not shuffled.
        """
        if keys_df is None or not self.layout.exists():
            return self._current(self._versions.read())
        keys_df = broadcast_if_small(keys_df.distinct())
        versions_df = self._versions.read_within(
            self.layout.extent_of(keys_df, keys_df.columns[0])
        )
        return self._current(
            skew_safe_join(versions_df, keys_df, keys_df.columns, "left_semi")
        )

    def upsert(self, changes_df: DataFrame, keep: Column | None = None) -> None:
        """Upsert ``changes_df`` by key, writing tombstones for rows that do not satisfy ``keep``.

        Each change is a full row, so the operation is idempotent, even after a partial write.
        """
        is_kept = lit(True) if keep is None else keep.eqNullSafe(True)
        changes_df = materialize(
            changes_df.select(*self.layout.schema, is_kept.alias("is_kept"))
        )
        partitions = self.layout.touched_by(changes_df)
        if not partitions:
            return
        row_counts = self._versions.count_by(zeroifnull("version"), partitions)
        max_version = max(
            (version for counts in row_counts.values() for version in counts), default=0
        )
        to_compact = {
            partition
            for partition, counts in row_counts.items()
            if _needs_compaction(counts)
        }
        if to_compact:
            current_df = self._current(self._versions.read(to_compact))
            self._versions.overwrite(
                current_df.withColumns(
                    {"is_kept": lit(True), "version": _version_literal(max_version)}
                )
            )
        self._versions.append(
            changes_df.withColumn("version", _version_literal(max_version + 1))
        )

    def exchange(self, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the current rows in ``old_df`` with ``new_df``, writing only the differences."""
        row_struct = struct(*self.layout.schema)
        joined_df = old_df.select(*self.keys, row_struct.alias("old")).join(
            new_df.select(*self.keys, row_struct.alias("new")), list(self.keys), "full"
        )
        changes_df = joined_df.filter("NOT old <=> new").withColumn(
            "row", coalesce("new", "old")
        )
        self.upsert(changes_df.select("row.*", "new"), keep=isnotnull("new"))

    @property
    def _versions(self) -> PartitionedTable:
        schema = self.layout.schema | {"is_kept": "boolean", "version": "bigint"}
        return replace(self.layout, schema=schema)

    def _current(self, versions_df: DataFrame) -> DataFrame:
        latest_row = max_by(
            struct(*self.layout.schema, "is_kept"), zeroifnull("version")
        )
        latest_df = (
            versions_df.groupBy(*self.keys).agg(latest_row.alias("row")).select("row.*")
        )
        return latest_df.filter("is_kept IS NOT FALSE").drop("is_kept")


def _needs_compaction(counts_by_version: dict[int, int]) -> bool:
    total_count = sum(counts_by_version.values())
    changed_count = total_count - counts_by_version[min(counts_by_version)]
    return (
        len(counts_by_version) >= VERSIONS_BEFORE_COMPACTION
        and changed_count >= _COMPACTION_CHANGE_RATIO * total_count
    )


def _version_literal(number: int) -> Column:
    return lit(number).cast("bigint")
