"""Parquet table abstractions with idempotent write operations.

Every write uses Spark's commit protocol, so lost executors and retried tasks leave no partial
output. Plain Parquet has no cross-directory transactions, so concurrent writers are not supported.

Writes ``rebalance`` by default, producing one file for a small partition and splitting a large one
across tasks. Disable this shuffle if tasks are already balanced and each covers few partitions.
"""

from collections import defaultdict
from collections.abc import Container, Iterable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from foliolake.schemas import Schema, to_ddl
from foliolake.sources import filesystem
from foliolake.sources.inputs import create_empty_df, read_parquet
from foliolake.sources.scratch import cached

PartitionValue = date | int | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class DataBounds:
    """The partitions and min/max ``key`` values of a set of rows, used to prune reads."""

    partitions: set[PartitionValue]
    key: str
    low: int | None
    high: int | None


@dataclass(frozen=True)
class Table:
    """An unpartitioned Parquet table with each file sorted by ``sort_by``."""

    spark: SparkSession
    path: str
    schema: Schema
    sort_by: Sequence[str]

    def exists(self) -> bool:
        """Return whether the table path exists."""
        return filesystem.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist."""
        if not self.exists():
            return create_empty_df(self.spark, self.schema)
        return read_parquet(self.spark, self.path, self.schema).selectExpr(*self.schema)

    def append(self, df: DataFrame, *, rebalance: bool = True) -> None:
        """Append ``df`` without modifying existing files."""
        self._writer(df, rebalance).mode("append").parquet(self.path)

    def overwrite(self, df: DataFrame, *, rebalance: bool = True) -> None:
        """Overwrite the table. Materialize ``df`` first if it is derived from this table."""
        self._writer(df, rebalance).mode("overwrite").parquet(self.path)

    def overwrite_if_changed(self, df: DataFrame) -> None:
        """Overwrite a small table unless it already contains exactly the rows in ``df``."""
        existing_df = self.read()
        if existing_df.inputFiles():
            signed_df = df.selectExpr(*self.schema, "1 AS sign").union(
                existing_df.selectExpr("*", "-1")
            )
            diff_df = signed_df.groupBy(*self.schema).agg(
                F.sum("sign").alias("surplus")
            )
            if diff_df.filter("surplus != 0").isEmpty():
                return
        self.overwrite(df, rebalance=False)

    def _writer(self, df: DataFrame, rebalance: bool) -> DataFrameWriter:
        df = df.selectExpr(*self.schema)
        if rebalance:
            df = df.hint("rebalance", self.sort_by[0])
        return df.sortWithinPartitions(*self.sort_by).write


@dataclass(frozen=True)
class PartitionedTable(Table):
    """A Parquet table partitioned by the date or integer column ``partition_by``.

    The partition column is part of the schema unless ``placement`` derives it from other columns.
    A derived column exists only in directory names and is hidden from readers and writers.
    """

    partition_by: str = "ingested_date"
    placement: Column | None = field(default=None, compare=False)

    def partitions(self) -> dict[PartitionValue, str]:
        """Map each existing partition value to its directory."""
        paths = filesystem.list_folders(
            self.spark, filesystem.join(self.path, f"{self.partition_by}=*")
        )
        return {_parse_partition_value(path): path for path in paths}

    def touched_by(self, df: DataFrame) -> set[PartitionValue]:
        """Return the distinct partition values of the rows in ``df``."""
        partitions_df = self._placed(df).select(self.partition_by).distinct()
        return {value for (value,) in partitions_df.collect()}

    def read(self, partitions: Container[PartitionValue] | None = None) -> DataFrame:
        """Read all rows, or only the given partitions without listing files in the others."""
        if partitions is None:
            return super().read()
        paths = [
            path for value, path in self.partitions().items() if value in partitions
        ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(to_ddl(self.schema)).option(
            "basePath", self.path
        )
        return reader.parquet(*paths).selectExpr(*self.schema)

    def count_by(
        self, column: Column, partitions: Container[PartitionValue]
    ) -> dict[PartitionValue, dict]:
        """Count rows in each given partition, grouped by a low-cardinality ``column``."""
        counts_df = (
            self._placed(self.read(partitions))
            .groupBy(self.partition_by, column)
            .count()
        )
        counts_by_partition = defaultdict(dict)
        for partition, value, count in counts_df.collect():
            counts_by_partition[partition][value] = count
        return dict(counts_by_partition)

    def extent_of(self, df: DataFrame, key: str) -> DataBounds:
        """Return the partition values of ``df`` and the min/max of its non-null ``key``."""
        key_ranges = (
            self._placed(df)
            .groupBy(self.partition_by)
            .agg(F.min(key).alias("low"), F.max(key).alias("high"))
            .collect()
        )
        return DataBounds(
            {row[self.partition_by] for row in key_ranges},
            key,
            low=min((row.low for row in key_ranges), default=None),
            high=max((row.high for row in key_ranges), default=None),
        )

    def read_within(self, bounds: DataBounds) -> DataFrame:
        """Read rows within ``bounds``. Older files are skipped if the key increases over time."""
        in_range = col(bounds.key).between(bounds.low, bounds.high)
        return self.read(bounds.partitions).filter(in_range)

    def overwrite(self, df: DataFrame, *, rebalance: bool = True) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Old files are replaced only after all new ones are written, so ``df`` may read from them.
        """
        writer = self._writer(df, rebalance).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)

    def overwrite_with_nothing(self, partitions: Iterable[PartitionValue]) -> None:
        """Truncate the given existing partitions, which a dynamic ``overwrite`` cannot do."""
        to_truncate = set(partitions)
        if not to_truncate:
            return
        empty_df = create_empty_df(self.spark, self.schema).drop(self.partition_by)
        for value, path in self.partitions().items():
            if value in to_truncate:
                empty_df.write.mode("overwrite").parquet(path)

    def insert_missing(
        self,
        df: DataFrame,
        keys: Sequence[str],
        *,
        cache: bool = True,
        rebalance: bool = True,
    ) -> DataBounds:
        """Append rows whose non-null ``keys`` are not already in the table.

        The operation is idempotent, even after a partially committed append.
        Returns the bounds of all rows in ``df``, new or existing, on the first key.

        Disable ``cache`` if ``df`` is read directly from a cache. If ``rebalance`` is disabled and
        all rows are new, they are written without repartitioning and only their keys are shuffled.
        """
        df = df.selectExpr(*self.schema)
        with cached(df) if cache else nullcontext():
            bounds = self.extent_of(df, keys[0])
            if bounds.partitions:
                existing_df = self.read_within(bounds)
                if (
                    not rebalance
                    and df.join(existing_df, list(keys), "left_semi").isEmpty()
                ):
                    self.append(df, rebalance=False)
                else:
                    self.append(df.join(existing_df, list(keys), "left_anti"))
        return bounds

    def merge(
        self, changes_df: DataFrame, keys: Sequence[str], keep: Column | None = None
    ) -> None:
        """Upsert ``changes_df``, matching existing rows on ``keys`` and the partition column.

        A change that does not satisfy ``keep`` deletes the matching rows instead.
        Only affected partitions are read and rewritten.
        """
        keep = lit(True) if keep is None else keep
        with cached(self._placed(changes_df)) as changes_df:
            partition_has_upserts = dict(
                changes_df.groupBy(self.partition_by).agg(bool_or(keep)).collect()
            )
            if not partition_has_upserts:
                return
            keys_df = (
                changes_df.select(*keys, self.partition_by).distinct().hint("rebalance")
            )

            def read_unchanged(partitions: Container[PartitionValue]) -> DataFrame:
                existing_df = self._placed(self.read(partitions))
                return existing_df.join(
                    keys_df, keys_df.columns, "left_anti"
                ).selectExpr(*self.schema)

            to_truncate = {
                value
                for value, has_upserts in partition_has_upserts.items()
                if not has_upserts
            }
            if to_truncate:
                to_truncate -= self.touched_by(read_unchanged(to_truncate))
            upserts_df = changes_df.filter(keep).selectExpr(*self.schema)
            self.overwrite(read_unchanged(partition_has_upserts).union(upserts_df))
        self.overwrite_with_nothing(to_truncate)

    def compact(self, partitions: Container[PartitionValue]) -> None:
        """Compact the small files left by appends in ``partitions`` into evenly sized files."""
        self.overwrite(self.read(partitions))

    def _placed(self, df: DataFrame) -> DataFrame:
        if self.placement is None:
            return df
        return df.withColumn(self.partition_by, self.placement)

    def _writer(self, df: DataFrame, rebalance: bool) -> DataFrameWriter:
        df = self._placed(df.selectExpr(*self.schema))
        if rebalance:
            df = df.hint("rebalance", self.partition_by)
        sorted_df = df.sortWithinPartitions(self.partition_by, *self.sort_by)
        return sorted_df.write.partitionBy(self.partition_by)


def _parse_partition_value(path: str) -> PartitionValue:
    raw_value = path.rpartition("=")[2]
    if raw_value == _NULL_PARTITION:
        return None
    return int(raw_value) if raw_value.isdigit() else date.fromisoformat(raw_value)
