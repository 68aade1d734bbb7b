"""Builders for small test datasets and files. All holdings and figures are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from foliolake import schemas
from foliolake.sources.lake import Lake
from foliolake.sources.mapping import parse_mapping_entries

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def day(number: int) -> date:
    """Return the given day of March 2024. March 4 is a Monday."""
    return date(2024, 3, 1) + timedelta(days=number - 1)


def at(number: int, hour: float = 0) -> datetime:
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(days=number - 1, hours=hour)


def make_arrow_table(schema: schemas.Schema, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from dicts keyed by column name. Missing columns are null."""
    fields = [(name, _ARROW_TYPES[data_type]) for name, data_type in schema.items()]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def make_df(
    spark: SparkSession, schema: schemas.Schema, rows: Iterable[dict | tuple]
) -> DataFrame:
    records = (
        row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
        for row in rows
    )
    return spark.createDataFrame(make_arrow_table(schema, records))


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values or several as tuples, sorted with nulls first."""
    rows = [tuple(row.values()) for row in df.select(*columns).toArrow().to_pylist()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def snapshot(
    ticker: str | None, number: int, price: float | None = 1, hour=8, **columns
) -> dict:
    return {
        "account_id": 1,
        "ticker": ticker,
        "ingested_date": day(number),
        "ingested_timestamp": None if hour is None else at(number, hour),
        "current_price": price,
    } | columns


def snapshots(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, schemas.SNAPSHOT_SCHEMA, rows)


def make_mapping_json(**sectors: str) -> str:
    """Build an asset mapping JSON document that uses each ticker as its own symbol."""
    assets = {
        ticker: {"broker_ticker": ticker, "sector": sector}
        for ticker, sector in sectors.items()
    }
    return json.dumps({"assets": assets}, indent=2)


def mapping(
    spark: SparkSession, mapping_json: str = make_mapping_json(A="Tech")
) -> DataFrame:
    return parse_mapping_entries(
        make_df(spark, {"document": "string"}, [(mapping_json,)])
    )


def make_position_line(
    ticker: str, price: float = 1, stamp: datetime | None = None
) -> str:
    record = {"instrument": {"ticker": ticker}, "currentPrice": price}
    return json.dumps(record | ({"ingested_timestamp": str(stamp)} if stamp else {}))


def write_bronze_file(lake: Lake, path: str, *lines: str) -> None:
    """Write a text file to bronze, simulating a collector."""
    file_path = Path(lake.bronze_root, path)
    file_path.parent.mkdir(parents=True, exist_ok=True)
    file_path.write_bytes("\n".join(lines).encode())


def make_landed_file(
    file_id: int, path: str, *lines: str, account_id: int = 1
) -> tuple:
    return file_id, account_id, path, at(1), "\n".join(lines)


def list_data_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("part-*"))
