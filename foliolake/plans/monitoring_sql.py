"""DuckDB reference SQL for the monitoring queries."""

from foliolake.plans.shared_sql import CALLS, FIRST_DAY, LAST_DAY, folder_day, utc_day

PERIOD = "CAST(floor(epoch_us(ts) / 3e8) AS BIGINT)"

RUN_TOTALS = f"""
    SELECT run_id, account_id, min(ts) AS started_at, count(*) AS calls,
           max(c.records) FILTER (dataset = 'account') AS account_records,
           max(c.records) FILTER (dataset = 'positions') AS positions_records,
           CAST(coalesce(sum(c.records), 0) AS BIGINT) AS records,
           coalesce(sum(c.fetch_seconds), 0) AS fetch_seconds,
           coalesce(sum(c.write_seconds), 0) AS write_seconds,
           CAST(round(CAST(coalesce(sum(c.fetch_seconds), 0) + coalesce(sum(c.write_seconds), 0)
                           AS DECIMAL(24, 6)), 2) AS DOUBLE) AS duration_seconds,
           max(errors) <= 0 AS succeeded
    FROM {CALLS} c GROUP BY run_id, account_id"""

ERROR_RATES = f"""
    SELECT to_timestamp(period * 300) AS window_start, dataset,
           to_timestamp(period * 300 + 300) AS window_end, count(*) AS calls,
           CAST(sum(c.errors) AS BIGINT) AS errors, avg(if(c.errors > 0, 1, 0)) AS error_rate,
           sum(c.errors) > 0 AS breached
    FROM (SELECT *, {PERIOD} AS period FROM {CALLS}) c GROUP BY period, dataset"""

INCIDENTS = f"""
    WITH calls AS (SELECT *, {PERIOD} AS period FROM {CALLS}),
    breaches AS (
        SELECT period, period - row_number() OVER (ORDER BY period) AS episode
        FROM calls GROUP BY period HAVING sum(errors) > 0),
    members AS (SELECT * FROM calls JOIN breaches USING (period)),
    causes AS (
        SELECT episode, first(error_text ORDER BY n DESC, error_text) AS top_error
        FROM (SELECT episode, error_text, count(*) AS n FROM members
              WHERE errors > 0 AND error_text IS NOT NULL GROUP BY ALL)
        GROUP BY ALL)
    SELECT to_timestamp(min(period) * 300) AS started_at,
           to_timestamp(max(period) * 300 + 300) AS cleared_at, count(DISTINCT period) AS periods,
           CAST(sum(m.errors) AS BIGINT) AS errors,
           count(DISTINCT account_id) FILTER (m.errors > 0) AS accounts, top_error
    FROM members m LEFT JOIN causes USING (episode) GROUP BY episode, top_error"""

MISSED_SNAPSHOTS = f"""
    WITH due AS (
        SELECT account_id, timezone('Europe/Dublin', CAST(due_on AS DATE) + clock) AS due_at, slot
        FROM (SELECT account_id, unnest(generate_series(
                  {utc_day("min(ts)")}, {utc_day("max(ts)")}, INTERVAL 1 DAY)) AS due_on
              FROM ingest_log GROUP BY account_id),
             (VALUES ('open', TIME '08:20'), ('midday', TIME '13:20'), ('close', TIME '16:30'))
                 slots(slot, clock))
    SELECT due.account_id, due_at, slot, count(ts) AS calls,
           if(count(ts) = 0, 'not_run', 'failed') AS reason
    FROM due LEFT JOIN {CALLS} c ON c.account_id = due.account_id
     AND epoch_us(ts) >= epoch_us(due_at) AND epoch_us(ts) < epoch_us(due_at) + 3600000000
    GROUP BY due.account_id, due_at, slot
    HAVING count(*) FILTER (dataset = 'positions' AND errors <= 0) = 0"""

LOAD_RECONCILIATION = f"""
    WITH logged AS (
        SELECT account_id, {utc_day("ts")} AS ingested_date, CAST(sum(records) AS BIGINT) AS n
        FROM {CALLS} WHERE dataset = 'positions' AND errors <= 0
         AND {utc_day("ts")} BETWEEN {FIRST_DAY} AND {LAST_DAY} GROUP BY ALL),
    silver AS (SELECT account_id, ingested_date, count(*) AS n FROM position_snapshots GROUP BY ALL)
    SELECT account_id, ingested_date, coalesce(logged.n, 0) AS logged_records,
           coalesce(silver.n, 0) AS silver_rows, silver_rows - logged_records AS difference,
           ['missing', 'match', 'extra'][sign(difference) + 2] AS status
    FROM logged FULL JOIN silver USING (account_id, ingested_date)"""

LATE_FILE_RANGES = f"""
    WITH late AS (
        SELECT *, {folder_day("file_path", "positions")} AS folder_day,
               CAST({utc_day("landed_at")} - folder_day AS INTEGER) AS days_late
        FROM bronze_files WHERE days_late >= 2)
    SELECT account_id, min(folder_day) AS start_date, max(folder_day) AS end_date,
           count(*) AS late_files, max(days_late) AS max_days_late, max(landed_at) AS ready_at
    FROM (SELECT *, folder_day - CAST(dense_rank() OVER (
              PARTITION BY account_id ORDER BY folder_day) AS INTEGER) AS run FROM late)
    GROUP BY account_id, run"""

FAILURE_STALENESS = f"""
    WITH times AS (
        SELECT DISTINCT account_id, ingested_timestamp AS taken_at FROM position_snapshots
        WHERE ingested_timestamp IS NOT NULL)
    SELECT run_id, dataset, c.account_id, ts AS failed_at, b.taken_at AS last_snapshot_at,
           a.taken_at AS next_snapshot_at,
           (epoch_us(ts) - epoch_us(b.taken_at)) / 1e6 AS stale_seconds,
           (epoch_us(a.taken_at) - epoch_us(ts)) / 1e6 AS recovery_seconds
    FROM (SELECT * FROM {CALLS} WHERE errors > 0) c
    ASOF LEFT JOIN times b ON b.account_id = c.account_id AND ts >= b.taken_at
    ASOF LEFT JOIN times a ON a.account_id = c.account_id AND ts < a.taken_at"""

# All input values, for validating the approximate quantiles.
CALL_DURATIONS = f"""
    SELECT {utc_day("ts")} AS log_date, dataset, split_part(phase, '_', 1) AS phase,
           list(seconds) AS exact
    FROM (UNPIVOT {CALLS} ON fetch_seconds, write_seconds INTO NAME phase VALUE seconds)
    GROUP BY ALL ORDER BY ALL"""
