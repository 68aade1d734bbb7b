"""Storage layout of a data lake's tables and state files."""

import uuid
from collections.abc import Container, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from foliolake import schemas
from foliolake.days import DayRange
from foliolake.functions.dates import utc_day
from foliolake.functions.paths import POSITIONS
from foliolake.sources import catalog, filesystem
from foliolake.sources.bronze import Bronze
from foliolake.sources.scratch import make_scratch_path
from foliolake.sources.tables import PartitionedTable, Table
from foliolake.sources.watermark import Watermark

# Table names registered in the Spark catalog.
SILVER_TABLE = "silver_positions"
FACT_TABLE = "fact_positions"
ASSET_TABLE = "dim_asset"
CALENDAR_TABLE = "dim_date"


@dataclass(frozen=True)
class Lake:
    """The bronze, silver and gold layers, possibly in separate buckets, and their catalog database.

    ``plain_account_id`` is the default for data without an account ID. ``account_buckets`` is the
    partition count of account-partitioned tables and must not change once they exist. It controls
    how much data a merge rewrites, not its parallelism: multiple tasks write a large partition.
    """

    spark: SparkSession
    bronze_root: str
    silver_root: str
    gold_root: str
    database: str = "portfolio"
    positions_prefix: str = "positions/"
    plain_account_id: int = 0
    account_buckets: int = 8

    @classmethod
    def at(cls, spark: SparkSession, root: str, **options) -> "Lake":
        """Return a lake with its layers in ``bronze/``, ``silver/`` and ``gold/`` under ``root``."""
        layer_roots = (
            filesystem.join(root, layer) for layer in ("bronze", "silver", "gold")
        )
        return cls(spark, *layer_roots, **options)

    @classmethod
    def scratch(cls, spark: SparkSession, **options) -> "Lake":
        """Return a new, empty lake in the cluster's shared folder, with a unique database name."""
        database = f"foliolake_{uuid.uuid4().hex[:12]}"
        return cls.at(spark, make_scratch_path(spark), database=database, **options)

    @property
    def bronze(self) -> Bronze:
        """Raw lines, partitioned by dataset and ingestion date."""
        return Bronze(self.spark, self.bronze_root, self.plain_account_id)

    def prefix_of(self, dataset: str) -> str:
        """Return the bronze prefix of a collected dataset."""
        return self.positions_prefix if dataset == POSITIONS else f"{dataset}/"

    @property
    def bronze_quarantine(self) -> PartitionedTable:
        """Lines excluded from compaction because they are not valid records, stored verbatim."""
        return self._daily(
            self.bronze_root, "audit/quarantine", schemas.DATED_LINE_SCHEMA, ["file_id"]
        )

    @property
    def receipts(self) -> PartitionedTable:
        """One row per response ever ingested, used to detect duplicate deliveries."""
        return self._daily(
            self.bronze_root, "audit/receipts", schemas.RECEIPT_SCHEMA, ["response_id"]
        )

    @property
    def rejected_responses(self) -> PartitionedTable:
        """Responses rejected during ingestion, with their payload and rejection reason."""
        name = "audit/rejected_responses"
        schema = schemas.REJECTED_RESPONSE_SCHEMA
        return self._daily(self.bronze_root, name, schema, ["response_id"])

    @property
    def stray_files(self) -> PartitionedTable:
        """Imported positions files outside any date partition, stored in full but never loaded."""
        path = filesystem.join(self.bronze_root, "audit/stray_files")
        schema = schemas.LANDED_FILE_SCHEMA
        landed_date = utc_day("landed_at")
        return PartitionedTable(
            self.spark, path, schema, ["file_id"], "day", landed_date
        )

    @property
    def silver(self) -> PartitionedTable:
        """One typed row per position and snapshot, including duplicates."""
        return self._daily(
            self.silver_root,
            "positions",
            schemas.STORED_SNAPSHOT_SCHEMA,
            ["account_id"],
        )

    @property
    def quarantine(self) -> PartitionedTable:
        """Bronze lines rejected by the silver load, with their source location and reason."""
        return self._daily(
            self.silver_root, "quarantine", schemas.REJECTED_LINE_SCHEMA, ["file_id"]
        )

    @property
    def load_warnings(self) -> Table:
        """Warnings from the most recent silver load that checked for them."""
        path = filesystem.join(self.silver_root, "warnings")
        return Table(self.spark, path, schemas.LOAD_WARNING_SCHEMA, ["account_id"])

    @property
    def distinct_silver(self) -> PartitionedTable:
        """Deduplicated silver positions."""
        name = "distinct_positions"
        schema = schemas.DISTINCT_SNAPSHOT_SCHEMA
        return self._daily(self.silver_root, name, schema, ["account_id"])

    @property
    def silver_watermark(self) -> Watermark:
        """The last fully loaded date in silver."""
        return Watermark(
            self.spark, filesystem.join(self.silver_root, "state/watermark.json")
        )

    @property
    def facts(self) -> PartitionedTable:
        """The positions fact table: one row per account, ticker and day."""
        return self.daily_table(
            "fact_positions", schemas.STORED_FACT_SCHEMA, ["ticker", "account_id"]
        )

    @property
    def removed_facts(self) -> PartitionedTable:
        """Fact rows deleted or replaced by repairs."""
        return self.daily_table(
            "audit/removed_facts", schemas.REMOVED_FACT_SCHEMA, ["account_id"]
        )

    @property
    def fact_repairs(self) -> PartitionedTable:
        """Audit log of the repair action applied to each affected fact row."""
        return self.daily_table(
            "audit/fact_repairs", schemas.FACT_REPAIR_SCHEMA, ["account_id"]
        )

    @property
    def dim_asset(self) -> Table:
        """The asset dimension: one row per ticker."""
        return self.table("dim_asset", schemas.DIM_ASSET_SCHEMA, ["ticker"])

    @property
    def rejected_entries(self) -> Table:
        """Entries of the current mapping that are excluded from the asset dimension."""
        return self.table(
            "rejected_mapping_entries", schemas.REJECTED_ENTRY_SCHEMA, ["symbol"]
        )

    @property
    def dim_date(self) -> Table:
        """The date dimension: one row per calendar day covered by any load."""
        return self.table("dim_date", schemas.DIM_DATE_SCHEMA, ["date_id"])

    @property
    def gold_watermark(self) -> Watermark:
        """The last fully loaded date in gold."""
        return Watermark(
            self.spark, filesystem.join(self.gold_root, "state/watermark.json")
        )

    @property
    def account_watermarks(self) -> PartitionedTable:
        """Watermarks per account and stage, for lakes that load accounts individually."""
        return self.account_table(
            "state/account_watermarks", schemas.ACCOUNT_WATERMARK_SCHEMA
        )

    @property
    def current_positions(self) -> PartitionedTable:
        """Each account's positions as of its latest snapshot."""
        return self.account_table("current_positions", schemas.CURRENT_POSITION_SCHEMA)

    @property
    def position_versions(self) -> Table:
        """Validity intervals of each position."""
        sort_by = ["account_id", "ticker", "valid_from"]
        return self.table("position_versions", schemas.POSITION_VERSION_SCHEMA, sort_by)

    @property
    def holder_sketches(self) -> PartitionedTable:
        """Mergeable sketches of the holders per ticker and day."""
        return self.daily_table(
            "holder_sketches", schemas.HOLDER_SKETCH_SCHEMA, ["ticker"]
        )

    def table(self, name: str, schema: schemas.Schema, sort_by: Sequence[str]) -> Table:
        """Return an unpartitioned gold table."""
        return Table(self.spark, filesystem.join(self.gold_root, name), schema, sort_by)

    def daily_table(
        self,
        name: str,
        schema: schemas.Schema,
        sort_by: Sequence[str],
        date_col: str = "ingested_date",
    ) -> PartitionedTable:
        """Return a gold table partitioned by ``date_col``."""
        path = filesystem.join(self.gold_root, name)
        return PartitionedTable(self.spark, path, schema, sort_by, date_col)

    def event_table(
        self, name: str, schema: schemas.Schema, timestamp_col: str
    ) -> PartitionedTable:
        """Return a gold table of account events, partitioned by the UTC date of ``timestamp_col``."""
        path = filesystem.join(self.gold_root, name)
        return PartitionedTable(
            self.spark, path, schema, ["account_id"], "day", utc_day(timestamp_col)
        )

    def account_table(self, name: str, schema: schemas.Schema) -> PartitionedTable:
        """Return a gold table hash-partitioned by account ID."""
        path = filesystem.join(self.gold_root, name)
        bucket = pmod(xxhash64("account_id"), lit(self.account_buckets)).cast("int")
        return PartitionedTable(
            self.spark, path, schema, ["account_id"], "bucket", bucket
        )

    def register(self, name: str, loaded_days: Container[date] = ()) -> None:
        """Register one of the four catalog tables and add its partitions for ``loaded_days``."""
        location = filesystem.qualify_path(
            self.spark, filesystem.join(self.gold_root, "catalog")
        )
        catalog.create_database(self.spark, self.database, location)
        catalog.register(self._named_tables[name], self.database, name, loaded_days)

    def register_all(self) -> None:
        """Register all catalog tables and partitions. Tables not yet written appear empty."""
        for name in self._named_tables:
            self.register(name, DayRange(date.min, date.max))

    def by_name(self, name: str) -> DataFrame:
        """Read a registered table through the Spark catalog."""
        return self.spark.table(catalog.quote_identifier(self.database, name))

    @property
    def _named_tables(self) -> dict[str, Table]:
        return {
            SILVER_TABLE: self.silver,
            FACT_TABLE: self.facts,
            ASSET_TABLE: self.dim_asset,
            CALENDAR_TABLE: self.dim_date,
        }

    def _daily(
        self, root: str, name: str, schema: schemas.Schema, sort_by: Sequence[str]
    ) -> PartitionedTable:
        return PartitionedTable(
            self.spark, filesystem.join(root, name), schema, sort_by
        )
