"""Explicit schema definitions. The library never infers a schema from data.

A schema maps column names to Spark SQL types in table order, so ``df.select(*SNAPSHOT_SCHEMA)``
selects its columns and ``|`` extends it.
"""

Schema = dict[str, str]
NestedSchema = dict[str, "str | NestedSchema"]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


# Inputs

RESPONSE_SCHEMA = {
    "response_id": "bigint",
    "run_id": "bigint",
    "account_id": "bigint",
    "dataset": "string",
    "fetched_at": "timestamp",
    "payload": "string",
}

REGISTRY_SCHEMA = {"dataset": "string", "response_shape": "string", "prefix": "string"}

LANDED_FILE_SCHEMA = {
    "file_id": "bigint",
    "account_id": "bigint",
    "file_path": "string",
    "landed_at": "timestamp",
    "body": "string",
}

MAPPING_UPLOAD_SCHEMA = {
    "revision": "bigint",
    "uploaded_at": "timestamp",
    "document": "string",
}

INGEST_LOG_SCHEMA = {
    "run_id": "bigint",
    "account_id": "bigint",
    "run_type": "string",
    "dataset": "string",
    "ts": "timestamp",
    "records": "bigint",
    "fetch_seconds": "double",
    "write_seconds": "double",
    "errors": "bigint",
    "error_text": "string",
}

ACCOUNT_WATERMARK_SCHEMA = {
    "account_id": "bigint",
    "stage": "string",
    "last_processed_date": "date",
}

BACKFILL_REQUEST_SCHEMA = {
    "request_id": "bigint",
    "account_id": "bigint",
    "stage": "string",
    "requested_at": "timestamp",
    "start_date": "date",
    "end_date": "date",
}

# Bronze

# One raw line with its lineage. A landed response is treated as a file keyed by its response_id.
BRONZE_LINE_SCHEMA = {
    "file_id": "bigint",
    "line_no": "int",
    "account_id": "bigint",
    "dataset": "string",
    "file_path": "string",
    "landed_at": "timestamp",
    "line": "string",
}
DATED_LINE_SCHEMA = BRONZE_LINE_SCHEMA | {"ingested_date": "date"}

# Fields of the broker's position record that are loaded into silver. Timestamps arrive as strings.
POSITION_RECORD_SCHEMA = {
    "instrument": {
        "ticker": "string",
        "name": "string",
        "isin": "string",
        "currency": "string",
    },
    "createdAt": "string",
    "quantity": "double",
    "quantityAvailableForTrading": "double",
    "quantityInPies": "double",
    "currentPrice": "double",
    "averagePricePaid": "double",
    "walletImpact": {
        "currency": "string",
        "totalCost": "double",
        "currentValue": "double",
        "unrealizedProfitLoss": "double",
        "fxImpact": "double",
    },
    "ingested_timestamp": "string",
}

RECEIPT_SCHEMA = {
    "response_id": "bigint",
    "account_id": "bigint",
    "dataset": "string",
    "verdict": "string",
    "batch": "string",
    "ingested_date": "date",
}

REJECTED_RESPONSE_SCHEMA = RESPONSE_SCHEMA | {
    "reason": "string",
    "ingested_date": "date",
}

# Silver

SNAPSHOT_SCHEMA = {
    "account_id": "bigint",
    "name": "string",
    "ticker": "string",
    "isin": "string",
    "created_at": "timestamp",
    "asset_currency": "string",
    "avg_price_paid": "double",
    "current_price": "double",
    "quantity": "double",
    "quantity_available_for_trading": "double",
    "quantity_in_pies": "double",
    "account_currency": "string",
    "current_value": "double",
    "fx_impact": "double",
    "total_cost": "double",
    "unrealized_profit_loss": "double",
    "ingested_timestamp": "timestamp",
    "ingested_date": "date",
}

# Maps each silver column to its source field in the broker's position record.
POSITION_FIELDS = {
    "name": "instrument.name",
    "ticker": "instrument.ticker",
    "isin": "instrument.isin",
    "created_at": "createdAt",
    "asset_currency": "instrument.currency",
    "avg_price_paid": "averagePricePaid",
    "current_price": "currentPrice",
    "quantity": "quantity",
    "quantity_available_for_trading": "quantityAvailableForTrading",
    "quantity_in_pies": "quantityInPies",
    "account_currency": "walletImpact.currency",
    "current_value": "walletImpact.currentValue",
    "fx_impact": "walletImpact.fxImpact",
    "total_cost": "walletImpact.totalCost",
    "unrealized_profit_loss": "walletImpact.unrealizedProfitLoss",
    "ingested_timestamp": "ingested_timestamp",
}
NUMERIC_FIELDS = {
    name: path
    for name, path in POSITION_FIELDS.items()
    if SNAPSHOT_SCHEMA[name] == "double"
}

# The broker reports money to the cent and shares to eight decimals, so allow a rounding error of
# one unit in the last place.
MONEY_TOLERANCE = 0.015
SHARE_TOLERANCE = 0.000000015

# Stored silver rows also carry lineage: the source bronze line and the run that loaded them.
STORED_SNAPSHOT_SCHEMA = SNAPSHOT_SCHEMA | {
    "file_id": "bigint",
    "line_no": "int",
    "loaded_on": "date",
}

REJECTED_LINE_SCHEMA = {
    "file_id": "bigint",
    "line_no": "int",
    "account_id": "bigint",
    "file_path": "string",
    "reason": "string",
    "line": "string",
    "ingested_date": "date",
}

LOAD_WARNING_SCHEMA = {
    "account_id": "bigint",
    "ingested_date": "date",
    "kind": "string",
    "subject": "string",
    "line_count": "bigint",
}

# Gold

FACT_SCHEMA = {
    "account_id": "bigint",
    "ticker": "string",
    "ingested_date": "date",
    "ingested_timestamp": "timestamp",
    "asset_currency": "string",
    "avg_price_paid": "double",
    "close_price": "double",
    "quantity": "double",
    "current_value": "double",
    "fx_impact": "double",
    "total_cost": "double",
    "unrealized_profit_loss": "double",
    "open_price": "double",
    "unrealized_profit_loss_pct": "double",
    "price_change": "double",
    "daily_return_pct": "double",
    "date_id": "bigint",
}

# Stored facts also carry load metadata. window_start explains a null return after a gap: a load
# only looks back one day from that date.
STORED_FACT_SCHEMA = FACT_SCHEMA | {
    "snapshot_rows": "bigint",
    "window_start": "date",
    "request_id": "bigint",
    "loaded_on": "date",
}

REMOVED_FACT_SCHEMA = STORED_FACT_SCHEMA | {"repaired_on": "date"}

FACT_REPAIR_SCHEMA = {
    "account_id": "bigint",
    "ticker": "string",
    "ingested_date": "date",
    "action": "string",
    "rows_before": "bigint",
    "repaired_on": "date",
}

DIM_ASSET_SCHEMA = {
    "ticker": "string",
    "symbol": "string",
    "name": "string",
    "sector": "string",
    "industry": "string",
    "asset_type": "string",
    "is_etf": "boolean",
}

REJECTED_ENTRY_SCHEMA = DIM_ASSET_SCHEMA | {"reason": "string"}

DIM_DATE_SCHEMA = {
    "date_id": "bigint",
    "full_date": "date",
    "year": "int",
    "month": "int",
    "month_name": "string",
    "day": "int",
    "day_of_week": "int",
    "day_name": "string",
    "quarter": "int",
    "is_weekend": "boolean",
}

CURRENT_POSITION_SCHEMA = {
    "account_id": "bigint",
    "ticker": "string",
    "quantity": "double",
    "current_price": "double",
    "current_value": "double",
    "total_cost": "double",
    "unrealized_profit_loss": "double",
    "as_of": "timestamp",
}

POSITION_VERSION_SCHEMA = {
    "account_id": "bigint",
    "ticker": "string",
    "valid_from": "timestamp",
    "valid_to": "timestamp",
    "is_current": "boolean",
    "quantity": "double",
    "avg_price_paid": "double",
    "snapshots": "bigint",
}

DISTINCT_SNAPSHOT_SCHEMA = SNAPSHOT_SCHEMA | {"copies": "bigint", "variants": "bigint"}

HOLDER_SKETCH_SCHEMA = {
    "ticker": "string",
    "snapshot_rows": "bigint",
    "sketch": "binary",
    "ingested_date": "date",
}
