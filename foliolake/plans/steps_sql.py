"""DuckDB reference SQL for the individual pipeline steps."""

from foliolake.plans.gold_sql import LOAD_PROGRESS
from foliolake.plans.shared_sql import (
    VALIDATED_RESPONSES,
    DAILY,
    FIRST_DAY,
    LAST_DAY,
    LINES,
    LOADED_SILVER,
    calendar,
    facts,
    folder_day,
    reconciled_assets,
    utc_day,
)

ROUTES = f"""
    SELECT response_id, dataset, declared_shape,
           prefix || strftime(timezone('UTC', fetched_at), '%Y/%m/%d/') || dataset
               || strftime(timezone('UTC', fetched_at), '_%Y%m%dT%H%M%S.json') AS object_key
    FROM {VALIDATED_RESPONSES}"""

FOLDER_DAYS = f"""
    SELECT file_id, file_path, coalesce(
        {folder_day("file_path", "positions")}, {folder_day("file_path", "account")}) AS folder_day
    FROM bronze_files"""

POSITION_LINES = f"""
    SELECT file_id, line_no, account_id, file_path, landed_at, line,
           {folder_day("file_path", "positions")} AS ingested_date
    FROM {LINES} WHERE ingested_date IS NOT NULL"""

FLATTENED_POSITIONS = f"SELECT * FROM {LOADED_SILVER}"

DAILY_BARS = f"""
    SELECT ingested_date, account_id, ticker, asset_currency, avg_price_paid,
           current_price AS close_price, quantity, current_value, fx_impact, total_cost,
           unrealized_profit_loss, open_price, last_stamp AS ingested_timestamp, snapshot_rows
    FROM {DAILY}"""

PREVIOUS_CLOSES = f"""
    SELECT account_id, ticker, ingested_date, close_price, previous_date, previous_close
    FROM {facts()}"""

PLACEHOLDERS = (
    f"SELECT * FROM {reconciled_assets('position_snapshots')} WHERE symbol IS NULL"
)

SNAPSHOT_CALENDAR = f"""
    WITH days AS (
        SELECT CAST(unnest(generate_series({FIRST_DAY}, {LAST_DAY}, INTERVAL 1 DAY)) AS DATE)
               AS full_date)
    SELECT * FROM {calendar("days")}"""

GOLD_WINDOWS = (
    f"SELECT * EXCLUDE (watermark_after) FROM ({LOAD_PROGRESS}) WHERE stage = 'gold'"
)

REQUESTS_WITH_DATA = f"""
    SELECT * FROM (
        SELECT request_id, account_id, start_date,
               coalesce(end_date, {utc_day("requested_at")}) AS end_date
        FROM backfill_requests WHERE stage = 'gold') r
    WHERE EXISTS (SELECT 1 FROM position_snapshots s WHERE s.account_id = r.account_id
                  AND ingested_date BETWEEN start_date AND end_date)"""
