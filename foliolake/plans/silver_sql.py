"""DuckDB reference SQL for the silver queries."""

from foliolake.plans.shared_sql import (
    LINES,
    LOADED_SILVER,
    POSITION_RECORDS,
    flatten_records,
    folder_day,
    utc_day,
)
from foliolake.schemas import NUMERIC_FIELDS, SNAPSHOT_SCHEMA

_FOLDER_DAYS = f"""(
    SELECT DISTINCT {folder_day("file_path", "positions")} AS today FROM bronze_files
    WHERE today IS NOT NULL)"""

SILVER_FROM_ALL_FILES = f"SELECT * FROM {LOADED_SILVER}"

SILVER_AFTER_DAILY_RUNS = f"""
    WITH RECURSIVE
    lines AS MATERIALIZED (SELECT *, {utc_day("landed_at")} AS landed_on FROM {POSITION_RECORDS}),
    arrivals AS (SELECT ingested_date, min(landed_on) AS landed_on FROM lines GROUP BY ALL),
    schedule AS (SELECT today, row_number() OVER (ORDER BY today) AS run FROM {_FOLDER_DAYS}),
    runs(run, today, first_day, watermark) AS (
        SELECT CAST(0 AS BIGINT), CAST(NULL AS DATE), CAST(NULL AS DATE), CAST(NULL AS DATE)
        UNION ALL
        SELECT s.run, s.today, least(r.watermark + 1, s.today),
               if(EXISTS (SELECT 1 FROM arrivals WHERE landed_on <= s.today AND ingested_date
                          BETWEEN least(r.watermark + 1, s.today) AND s.today),
                  s.today - 1, r.watermark)
        FROM runs r JOIN schedule s ON s.run = r.run + 1),
    loads AS (
        SELECT ingested_date, max(today) AS loaded_on FROM arrivals JOIN runs
          ON ingested_date BETWEEN first_day AND today AND landed_on <= today GROUP BY ALL),
    loaded AS (SELECT * FROM lines JOIN loads USING (ingested_date) WHERE landed_on <= loaded_on)
    SELECT * FROM {flatten_records("loaded", "loaded_on")}"""

SILVER_AFTER_BACKFILLS = f"""
    WITH loaded AS (
        SELECT *, today - 3 AS watermark
        FROM {POSITION_RECORDS}, (SELECT max(today) AS today FROM {_FOLDER_DAYS})
        WHERE {utc_day("landed_at")} <= ingested_date OR ingested_date = today
           OR ingested_date BETWEEN today - 5 AND today - 2)
    SELECT * FROM {flatten_records("loaded", "watermark")}"""

BACKFILL_SILVER = f"""
    WITH requested AS (
        SELECT * FROM {POSITION_RECORDS} p
        WHERE EXISTS (
            SELECT 1 FROM backfill_requests r WHERE stage = 'silver' AND r.account_id = p.account_id
            AND ingested_date BETWEEN start_date AND coalesce(end_date, {utc_day("requested_at")})))
    SELECT * FROM {flatten_records("requested")}"""

DEAD_LETTER_OUTCOMES = f"""
    WITH sizes AS (
        SELECT file_id, count(*) FILTER (json_type(record) = 'OBJECT') AS records
        FROM {LINES} GROUP BY ALL),
    letters AS (
        SELECT file_id, account_id, file_path[14:] AS target_path,
               {folder_day("file_path[14:]", "positions")} AS ingested_date,
               CASE WHEN EXISTS (SELECT 1 FROM bronze_files o WHERE o.account_id = f.account_id
                                 AND o.file_path = f.file_path[14:]) THEN 'present'
                    WHEN EXISTS (SELECT 1 FROM bronze_files o WHERE o.account_id = f.account_id
                                 AND o.file_path = f.file_path AND o.file_id > f.file_id)
                    THEN 'superseded' ELSE 'restored' END AS status,
               records
        FROM bronze_files f JOIN sizes USING (file_id)
        WHERE starts_with(file_path, 'dead-letters/') AND ingested_date IS NOT NULL),
    silver AS (
        SELECT account_id, ingested_date, CAST(sum(records) AS BIGINT) AS day_rows
        FROM (SELECT account_id, ingested_date, 1 AS records FROM {POSITION_RECORDS}
              UNION ALL
              SELECT account_id, ingested_date, records FROM letters WHERE status = 'restored')
        GROUP BY ALL)
    SELECT letters.*, coalesce(day_rows, 0) AS day_rows
    FROM letters LEFT JOIN silver USING (account_id, ingested_date)"""

UNLOADABLE_LINES = rf"""
    SELECT file_id, line_no, account_id, file_path,
           CASE WHEN {folder_day("file_path", "positions")} IS NULL THEN 'no_folder_day'
                WHEN record IS NULL THEN 'invalid_json'
                WHEN json_type(record) != 'OBJECT' THEN 'not_object' END AS reason,
           regexp_replace(line, '\r$', '') AS line
    FROM {LINES}
    WHERE starts_with(file_path, 'positions/') AND NOT regexp_full_match(line, '[ \t\r]*')
      AND reason IS NOT NULL"""

DEDUPLICATED_SNAPSHOTS = f"""
    WITH counted AS (SELECT *, count(*) AS n FROM position_snapshots GROUP BY ALL)
    SELECT * EXCLUDE (n), n AS copies, CAST(1 AS BIGINT) AS variants
    FROM counted WHERE ticker IS NULL OR ingested_timestamp IS NULL
    UNION ALL
    SELECT * EXCLUDE (n), CAST(sum(n) OVER w AS BIGINT), count(*) OVER w
    FROM counted WHERE ticker IS NOT NULL AND ingested_timestamp IS NOT NULL
    WINDOW w AS (PARTITION BY account_id, ingested_date, ticker, ingested_timestamp)
    QUALIFY row_number() OVER (w ORDER BY
        {" + ".join(f"CAST({column} IS NULL AS INTEGER)" for column in SNAPSHOT_SCHEMA)},
        {", ".join(f"{column} DESC NULLS LAST" for column in SNAPSHOT_SCHEMA)}) = 1"""

CONSISTENCY_SCORES = f"""
    SELECT ingested_date, rule, count(is_broken) AS checked,
           count(*) FILTER (is_broken) AS violations,
           count(DISTINCT account_id) FILTER (is_broken) AS accounts,
           violations / nullif(checked, 0) AS violation_rate
    FROM (SELECT ingested_date, account_id, unnest(['profit', 'shares', 'fx', 'stamp']) AS rule,
                 unnest([
                     abs(unrealized_profit_loss - (current_value - total_cost)) > 0.015,
                     abs(quantity - (quantity_available_for_trading + quantity_in_pies)) > 1.5e-8,
                     CASE WHEN asset_currency = 'EUR' THEN fx_impact IS NOT NULL
                          WHEN asset_currency != 'EUR' THEN fx_impact IS NULL END,
                     {utc_day("ingested_timestamp")} != ingested_date]) AS is_broken
          FROM position_snapshots)
    GROUP BY ingested_date, rule"""

PRICE_OUTLIERS = """
    WITH priced AS (SELECT * FROM position_snapshots WHERE ticker IS NOT NULL AND current_price > 0)
    SELECT account_id, ticker, ingested_date, current_price, median_price,
           current_price / median_price AS ratio, count(*) AS row_count
    FROM priced
    JOIN (SELECT ticker, ingested_date, median(current_price) AS median_price
          FROM priced GROUP BY ALL HAVING count(*) >= 3) USING (ticker, ingested_date)
    WHERE current_price > 20 * median_price OR current_price < median_price / 20
    GROUP BY ALL"""

_ENCLOSING_FOLDER = (
    r"regexp_extract(file_path, '^(\w+/(\d+/\d+/\d+|[^/]*)/)[^/]*/', 1) || 'name'"
)

FULL_LOAD_WARNINGS = f"""
    WITH files AS (
        SELECT *, {folder_day("file_path", "positions")} AS ingested_date FROM bronze_files
        WHERE starts_with(file_path, 'positions/')),
    records AS MATERIALIZED {POSITION_RECORDS},
    loads AS (
        SELECT account_id, CAST(unnest(generate_series(
            min(ingested_date), max(ingested_date), INTERVAL 1 DAY)) AS DATE) AS ingested_date
        FROM files GROUP BY account_id)
    SELECT *, 'no_data' AS kind, '' AS subject, CAST(0 AS BIGINT) AS line_count
    FROM loads ANTI JOIN records USING (account_id, ingested_date)
    UNION ALL
    SELECT account_id, ingested_date, 'absent_field', path, count(*)
    FROM records, unnest({list(NUMERIC_FIELDS.values())}) AS fields(path)
    GROUP BY ALL HAVING count(json_type(record, '$.' || path)) = 0
    UNION ALL
    SELECT account_id, {folder_day(_ENCLOSING_FOLDER, "positions")} AS enclosing_day,
           if(enclosing_day IS NULL, 'stray_file', 'nested_file'), file_path,
           len(regexp_extract_all(body, '[^ \\t\\r\\n][^\\n]*'))
    FROM files WHERE ingested_date IS NULL"""
