"""Register stored tables in the Spark catalog so they can be queried by name."""

import re
from collections.abc import Container
from urllib.parse import unquote

from pyspark.sql import SparkSession

from foliolake.schemas import to_ddl
from foliolake.sources import filesystem
from foliolake.sources.tables import PartitionedTable, PartitionValue, Table


class CatalogConflictError(RuntimeError):
    """Raised when a table name is already registered with a different location."""


def quote_identifier(*parts: str) -> str:
    """Validate and quote a multipart identifier for safe use in SQL."""
    for part in parts:
        if not re.fullmatch(r"\w+", part, re.ASCII):
            raise ValueError(f"Not a valid catalog name: {part!r}")
    return ".".join(f"`{part}`" for part in parts)


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database if it does not exist."""
    statement = (
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)} LOCATION :location"
    )
    spark.sql(statement, {"location": location})


def register(
    table: Table,
    database: str,
    name: str,
    loaded_partitions: Container[PartitionValue] = (),
) -> None:
    """Register ``table`` as ``database.name``. This operation is idempotent.

    The table is external, so dropping it never deletes data. The first call discovers all
    partitions; later calls add only ``loaded_partitions`` to avoid scanning the full history.
    """
    spark = table.spark
    full_name = quote_identifier(database, name)
    if not spark.catalog.tableExists(full_name):
        _create_table(table, full_name)
        return
    _check_location(table, full_name)
    if isinstance(table, PartitionedTable):
        partition_specs = [
            f"PARTITION ({table.partition_by} = '{value}')"
            for value in table.partitions()
            if value in loaded_partitions
        ]
        if partition_specs:
            spark.sql(
                f"ALTER TABLE {full_name} ADD IF NOT EXISTS {' '.join(partition_specs)}"
            )
    spark.catalog.refreshTable(full_name)


def _create_table(table: Table, full_name: str) -> None:
    is_partitioned = isinstance(table, PartitionedTable)
    partition_clause = (
        f"PARTITIONED BY ({table.partition_by})" if is_partitioned else ""
    )
    table.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {full_name} ({to_ddl(table.schema)}) "
        f"USING parquet {partition_clause} LOCATION :location",
        {"location": filesystem.qualify_path(table.spark, table.path)},
    )
    if is_partitioned and table.exists():
        table.spark.catalog.recoverPartitions(full_name)


def _check_location(table: Table, full_name: str) -> None:
    spark = table.spark
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {full_name}").collect()
    location = next(row.data_type for row in details if row.col_name == "Location")
    candidate_paths = {
        filesystem.qualify_path(spark, path) for path in (location, unquote(location))
    }
    if filesystem.qualify_path(spark, table.path) not in candidate_paths:
        raise CatalogConflictError(f"{full_name} is at {location}, not at {table.path}")
