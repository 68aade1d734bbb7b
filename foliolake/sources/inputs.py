"""Readers for the input tables, each stored as ``NAME.parquet`` in a single folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from foliolake import schemas
from foliolake.sources import filesystem


@dataclass(frozen=True)
class Inputs:
    """Lazy readers for the input tables, each with an explicit schema."""

    spark: SparkSession
    folder: str

    @property
    def responses(self) -> DataFrame:
        """API responses awaiting ingestion. May contain duplicate deliveries."""
        return self._read("api_responses", schemas.RESPONSE_SCHEMA)

    @property
    def registry(self) -> DataFrame:
        """Each dataset's declared response shape and bronze folder."""
        return self._read("endpoint_registry", schemas.REGISTRY_SCHEMA)

    @property
    def files(self) -> DataFrame:
        """Landed files: one row per file, with its path and full contents."""
        return self._read("bronze_files", schemas.LANDED_FILE_SCHEMA)

    @property
    def snapshots(self) -> DataFrame:
        """The silver history: one row per open position and snapshot."""
        return self._read("position_snapshots", schemas.SNAPSHOT_SCHEMA)

    @property
    def mappings(self) -> DataFrame:
        """Uploads of the asset mapping document. The highest revision is current."""
        return self._read("asset_mappings", schemas.MAPPING_UPLOAD_SCHEMA)

    @property
    def log(self) -> DataFrame:
        """The ingestion log: one row per run and dataset. May contain duplicates."""
        return self._read("ingest_log", schemas.INGEST_LOG_SCHEMA)

    @property
    def watermarks(self) -> DataFrame:
        """The last fully loaded date per account and stage."""
        return self._read("account_watermarks", schemas.ACCOUNT_WATERMARK_SCHEMA)

    @property
    def requests(self) -> DataFrame:
        """Backfill requests, each covering a date range for one account."""
        return self._read("backfill_requests", schemas.BACKFILL_REQUEST_SCHEMA)

    @property
    def calendar(self) -> DataFrame:
        """The date dimension written by previous loads."""
        return self._read("stored_calendar", schemas.DIM_DATE_SCHEMA)

    @property
    def facts(self) -> DataFrame:
        """The daily facts written by previous loads. May contain incorrect or duplicate rows."""
        return self._read("stored_facts", schemas.FACT_SCHEMA)

    def prefixes(self) -> dict[str, str]:
        """Return each dataset's bronze prefix. The registry is a config table, safe to collect."""
        return dict(self.registry.select("dataset", "prefix").collect())

    def _read(self, name: str, schema: schemas.Schema) -> DataFrame:
        return read_parquet(
            self.spark, filesystem.join(self.folder, f"{name}.parquet"), schema
        )


def read_parquet(spark: SparkSession, path: str, schema: schemas.Schema) -> DataFrame:
    """Read a Parquet file or folder with an explicit schema."""
    return spark.read.schema(schemas.to_ddl(schema)).parquet(path)


def create_empty_df(spark: SparkSession, schema: schemas.Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = [
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in schema.items()
    ]
    return spark.range(0).selectExpr(*columns).limit(0)
