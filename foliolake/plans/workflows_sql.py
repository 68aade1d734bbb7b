"""DuckDB SQL reference queries for the expected results of the end-to-end workflows."""

from foliolake.plans.shared_sql import (
    ASSETS,
    FACT_COLUMNS,
    FIRST_DAY,
    LANDED_RECORDS,
    LAST_DAY,
    LOADED_SILVER,
    POSITION_RECORDS,
    facts,
    flatten_records,
    folder_day,
    reconciled_assets,
    utc_day,
)
from foliolake.plans.silver_sql import DEAD_LETTER_OUTCOMES
from foliolake.schemas import FACT_SCHEMA

FACTS_FROM_HISTORY_AND_FILES = f"""
    WITH loaded AS MATERIALIZED {LOADED_SILVER},
    silver AS (
        SELECT * FROM loaded
        UNION ALL SELECT * FROM position_snapshots ANTI JOIN loaded USING (ingested_date))
    SELECT {FACT_COLUMNS} FROM {facts("silver")}"""

FACTS_FROM_FILES_WITH_WATERMARKS = f"""
    SELECT {FACT_COLUMNS}, snapshot_rows, today - 1 AS silver_watermark, today - 1 AS gold_watermark
    FROM {facts(LOADED_SILVER)},
         (SELECT max({folder_day("file_path", "positions")}) AS today FROM bronze_files)"""

FACTS_FROM_FILES_AND_RESPONSES = f"""
    WITH fresh AS (SELECT * FROM {LANDED_RECORDS} WHERE dataset = 'positions'),
    silver AS (SELECT * FROM {LOADED_SILVER} UNION ALL SELECT * FROM {flatten_records("fresh")})
    SELECT {FACT_COLUMNS}, if(symbol IS NULL, 'Unknown', sector) AS sector
    FROM {facts("silver")} LEFT JOIN {ASSETS} USING (ticker)"""

REGISTERED_ROW_COUNTS = f"""
    SELECT 'silver_positions' AS table_name, 'ingested_date=' || ingested_date AS partition_name,
           count(*) AS row_count
    FROM position_snapshots GROUP BY ALL
    UNION ALL
    SELECT 'fact_positions', 'ingested_date=' || ingested_date, count(DISTINCT (account_id, ticker))
    FROM position_snapshots WHERE ticker IS NOT NULL GROUP BY ALL
    UNION ALL SELECT 'dim_asset', '', count(*) FROM {reconciled_assets("position_snapshots")}
    UNION ALL SELECT 'dim_date', '', coalesce({LAST_DAY} - {FIRST_DAY} + 1, 0)"""

_MATCH_CONDITION = " AND ".join(
    f"(s.{name} IS NOT DISTINCT FROM e.{name}"
    + (f" OR abs(s.{name} - e.{name}) <= 1e-9)" if data_type == "double" else ")")
    for name, data_type in FACT_SCHEMA.items()
)
_COMPARED_FACTS = f"""(
    SELECT account_id, ticker, ingested_date, s, e, coalesce(copies, 0) AS rows_before,
           CASE WHEN copies IS NULL THEN 'missing' WHEN e.date_id IS NULL THEN 'orphaned'
                WHEN copies > 1 THEN 'doubled' WHEN {_MATCH_CONDITION} THEN 'matching'
                ELSE 'stale' END AS status
    FROM (SELECT *, count(*) OVER same AS copies FROM stored_facts
          WINDOW same AS (PARTITION BY account_id, ticker, ingested_date)
          QUALIFY row_number() OVER same = 1) s
    FULL JOIN (SELECT {FACT_COLUMNS} FROM {facts()}) e USING (account_id, ticker, ingested_date))"""

FACT_DISCREPANCIES_BY_DAY = f"""
    SELECT ingested_date, CAST(sum(rows_before) AS BIGINT) AS facts,
           count(*) FILTER (status = 'missing') AS missing,
           count(*) FILTER (status = 'stale') AS stale,
           count(*) FILTER (status = 'doubled') AS doubled,
           count(*) FILTER (status = 'orphaned') AS orphaned,
           bool_or(status != 'matching') AS needs_backfill
    FROM {_COMPARED_FACTS} GROUP BY ALL"""

_REPAIRED_COLUMNS = (
    f"if(status = 'matching', s.{name}, e.{name}) AS {name}"
    for name in list(FACT_SCHEMA)[3:]
)

REPAIRED_FACTS = f"""
    SELECT account_id, ticker, ingested_date, {", ".join(_REPAIRED_COLUMNS)},
           CASE status WHEN 'matching' THEN 'kept' WHEN 'missing' THEN 'inserted'
                WHEN 'orphaned' THEN 'deleted' ELSE 'replaced' END AS action, rows_before
    FROM {_COMPARED_FACTS}"""

LINES_AFTER_EACH_CUTOVER_STEP = f"""
    WITH sizes AS (
        SELECT file_id, account_id, ingested_date, count(*) AS records,
               (SELECT max({folder_day("file_path", "positions")}) FROM bronze_files)
                   - min({utc_day("landed_at")}) AS age
        FROM {POSITION_RECORDS} GROUP BY file_id, account_id, ingested_date),
    arrivals AS (
        SELECT account_id, ingested_date, records, if(age >= 4, 1, if(age >= 2, 2, 3)) AS since
        FROM sizes
        UNION ALL
        SELECT account_id, ingested_date, records, 4 FROM ({DEAD_LETTER_OUTCOMES})
        WHERE status = 'restored' AND records > 0)
    SELECT CAST(step AS INTEGER) AS step_no, account_id, ingested_date, count(*) AS files,
           CAST(sum(records) AS BIGINT) AS bronze_lines, CAST(sum(records) AS BIGINT) AS silver_rows
    FROM arrivals JOIN range(1, 6) AS steps(step) ON step >= since GROUP BY ALL"""
