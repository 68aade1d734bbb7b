"""Helpers for comparing Spark results with DuckDB or other Spark results, ignoring row order."""

from collections.abc import Sequence

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

INPUT_TABLES = (
    "account_watermarks",
    "api_responses",
    "asset_mappings",
    "backfill_requests",
    "bronze_files",
    "endpoint_registry",
    "ingest_log",
    "position_snapshots",
    "stored_calendar",
    "stored_facts",
)
_UTC_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")


def run_sql(sql: str, data_dir: str, tables: Sequence[str] = INPUT_TABLES) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in tables:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, with a float tolerance for summation order."""
    actual = _canonicalize(actual)
    expected = _canonicalize(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        matches = pc.equal(actual_col.is_null(), expected_col.is_null()).to_numpy()
        if pa.types.is_floating(actual_col.type):
            values = (
                column.fill_null(0).to_numpy() for column in (actual_col, expected_col)
            )
            matches = matches & np.isclose(*values, rtol=1e-9, atol=1e-9)
        else:
            matches = (
                matches & pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
            )
        mismatches = np.flatnonzero(~matches)[:3]
        assert matches.all(), (
            name,
            actual.take(mismatches).to_pylist(),
            expected.take(mismatches).to_pylist(),
        )


def _canonicalize(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = {
        name: (
            column.cast(_UTC_TIMESTAMP_TYPE)
            if pa.types.is_timestamp(column.type)
            else column
        )
        for name, column in zip(table.column_names, table.columns, strict=True)
    }
    sort_columns = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_columns])
