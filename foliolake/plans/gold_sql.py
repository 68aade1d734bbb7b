"""DuckDB reference SQL for the gold queries."""

from foliolake.plans.shared_sql import (
    FACT_COLUMNS,
    FIRST_DAY,
    LAST_DAY,
    LOADED_SILVER,
    POSITION_RECORDS,
    calendar,
    facts,
    reconciled_assets,
    utc_day,
)

_PREVIOUS_CLOSE_IN_WINDOW = "previous_date >= window_start - 1"
_PREVIOUS_CLOSE_IS_YESTERDAY = "previous_date = ingested_date - 1"

DAILY_FACTS = f"SELECT {FACT_COLUMNS} FROM {facts()}"

CONSECUTIVE_FACTS = (
    f"SELECT {FACT_COLUMNS} FROM {facts(compare_if=_PREVIOUS_CLOSE_IS_YESTERDAY)}"
)

FACTS_AFTER_INCREMENTAL_RUNS = f"""
    WITH RECURSIVE
    days AS (SELECT DISTINCT ingested_date FROM position_snapshots),
    schedule AS (
        SELECT unnest([1, 2, 3, 4]) AS run,
               unnest([{FIRST_DAY} + 1, {LAST_DAY} - 7, {LAST_DAY} - 1, {LAST_DAY}]) AS today),
    runs(run, today, first_day, watermark) AS (
        SELECT 0, CAST(NULL AS DATE), CAST(NULL AS DATE), CAST(NULL AS DATE)
        UNION ALL
        SELECT s.run, s.today, least(r.watermark + 1, s.today),
               if(EXISTS (SELECT 1 FROM days
                          WHERE ingested_date BETWEEN least(r.watermark + 1, s.today) AND s.today),
                  s.today - 1, r.watermark)
        FROM runs r JOIN schedule s ON s.run = r.run + 1),
    loads AS (
        SELECT ingested_date, arg_max(today, run) AS loaded_on,
               arg_max(first_day, run) AS window_start
        FROM days JOIN runs ON ingested_date BETWEEN first_day AND today GROUP BY ALL)
    SELECT {FACT_COLUMNS}, loaded_on
    FROM {facts(loads="JOIN loads USING (ingested_date)", compare_if=_PREVIOUS_CLOSE_IN_WINDOW)}"""

BACKFILL_FACTS = f"""
    WITH winners AS (
        SELECT account_id, ingested_date, request_id, start_date AS window_start
        FROM (SELECT DISTINCT account_id, ingested_date FROM position_snapshots)
        JOIN backfill_requests USING (account_id)
        WHERE stage = 'gold'
          AND ingested_date BETWEEN start_date AND coalesce(end_date, {utc_day("requested_at")})
        QUALIFY row_number() OVER (
            PARTITION BY account_id, ingested_date ORDER BY requested_at DESC, request_id DESC) = 1)
    SELECT {FACT_COLUMNS}, request_id
    FROM {facts(loads="JOIN winners USING (account_id, ingested_date)", compare_if=_PREVIOUS_CLOSE_IN_WINDOW)}"""


def _last_day_facts_for_run(run_no: int, cutoff_predicate: str) -> str:
    snapshots = f"(SELECT * FROM position_snapshots WHERE ingested_date < {LAST_DAY} OR {cutoff_predicate})"
    return f"""SELECT {run_no} AS run_no, {FACT_COLUMNS} FROM {facts(snapshots, compare_if=_PREVIOUS_CLOSE_IS_YESTERDAY)}
        WHERE ingested_date = {LAST_DAY}"""


LAST_DAY_AFTER_EACH_RUN = " UNION ALL ".join(
    [
        _last_day_facts_for_run(
            1, "timezone('UTC', ingested_timestamp) < ingested_date + TIME '12:00'"
        ),
        _last_day_facts_for_run(
            2, "timezone('UTC', ingested_timestamp) < ingested_date + TIME '15:00'"
        ),
        _last_day_facts_for_run(3, "true"),
    ]
)

CATCH_UP_FACTS = f"""
    WITH windows AS (
        SELECT account_id, least(last_processed_date + 1, {LAST_DAY}) AS window_start
        FROM (SELECT DISTINCT account_id FROM position_snapshots)
        LEFT JOIN (SELECT * FROM account_watermarks WHERE stage = 'gold') USING (account_id))
    SELECT {FACT_COLUMNS}, window_start
    FROM {facts(loads="JOIN windows USING (account_id)", compare_if=_PREVIOUS_CLOSE_IN_WINDOW)}
    WHERE ingested_date >= window_start"""

LOAD_PROGRESS = f"""
    WITH inputs AS (
        SELECT 'silver' AS stage, account_id, ingested_date FROM {POSITION_RECORDS}
        UNION ALL SELECT 'gold', account_id, ingested_date FROM position_snapshots),
    windows AS (
        SELECT account_id, stage, last_processed_date AS watermark_before,
               least(last_processed_date + 1, today) AS start_date, today AS end_date
        FROM (SELECT account_id, stage FROM inputs
              UNION SELECT account_id, stage FROM account_watermarks
                    WHERE stage IN ('silver', 'gold'))
        LEFT JOIN account_watermarks USING (account_id, stage)
        LEFT JOIN (SELECT stage, max(ingested_date) AS today FROM inputs GROUP BY ALL)
            USING (stage))
    SELECT *, if(rows_found > 0, end_date - 1, watermark_before) AS watermark_after
    FROM (SELECT windows.*,
                 count(*) FILTER (ingested_date BETWEEN start_date AND end_date) AS rows_found
          FROM windows LEFT JOIN inputs USING (account_id, stage) GROUP BY ALL)"""


def _latest_positions(snapshots: str) -> str:
    return f"""(
        SELECT account_id, ticker, max(quantity) AS quantity, max(current_price) AS current_price,
               max(current_value) AS current_value, ingested_timestamp AS as_of
        FROM (SELECT * FROM {snapshots} WHERE ticker IS NOT NULL
              QUALIFY ingested_timestamp = max(ingested_timestamp) OVER (PARTITION BY account_id))
        GROUP BY ALL)"""


MERGE_ACTIONS = f"""
    WITH held AS {_latest_positions("position_snapshots")}, arrived AS {_latest_positions(LOADED_SILVER)},
    newer AS (
        SELECT * FROM arrived a WHERE NOT EXISTS (
            SELECT 1 FROM held h WHERE h.account_id = a.account_id AND h.as_of >= a.as_of))
    SELECT account_id, ticker, action, quantity, current_price, current_value, as_of FROM (
        SELECT newer.*, if(held.as_of IS NULL, 'inserted', 'updated') AS action
        FROM newer LEFT JOIN held USING (account_id, ticker)
        UNION ALL
        SELECT *, if(account_id IN (SELECT account_id FROM newer), 'deleted', 'kept')
        FROM held ANTI JOIN newer USING (account_id, ticker))"""

POSITION_VERSIONS = """
    WITH times AS (
        SELECT *, row_number() OVER w AS n, lead(ingested_timestamp) OVER w AS next_time
        FROM (SELECT DISTINCT account_id, ingested_timestamp FROM position_snapshots
              WHERE ingested_timestamp IS NOT NULL)
        WINDOW w AS (PARTITION BY account_id ORDER BY ingested_timestamp)),
    states AS (
        SELECT *, n - row_number() OVER (
            PARTITION BY account_id, ticker, quantity, avg_price_paid ORDER BY n) AS run
        FROM (SELECT account_id, ticker, ingested_timestamp, max(quantity) AS quantity,
                     max(avg_price_paid) AS avg_price_paid
              FROM position_snapshots WHERE ticker IS NOT NULL GROUP BY ALL)
        JOIN times USING (account_id, ingested_timestamp))
    SELECT account_id, ticker, min(ingested_timestamp) AS valid_from,
           last(next_time ORDER BY n) AS valid_to, valid_to IS NULL AS is_current,
           quantity, avg_price_paid, count(*) AS snapshots
    FROM states GROUP BY account_id, ticker, quantity, avg_price_paid, run"""

FACTS_WITH_DIMENSIONS = f"""
    SELECT account_id, ticker, ingested_date, date_id, open_price, close_price, current_value,
           unrealized_profit_loss_pct, daily_return_pct, symbol, name, sector, industry,
           asset_type, is_etf, year, quarter, month_name, day_name, is_weekend
    FROM {facts()}
    JOIN {reconciled_assets("position_snapshots")} USING (ticker)
    JOIN {calendar("(SELECT DISTINCT ingested_date AS full_date FROM position_snapshots)")}
         USING (date_id)"""

# Exact counts to compare with the sketch estimates.
EXACT_HOLDERS = """
    SELECT ticker, coalesce(week, 'all') AS period, count(*) AS snapshot_rows,
           count(DISTINCT account_id) AS holders
    FROM (SELECT *, strftime(date_trunc('week', ingested_date), '%Y-%m-%d') AS week
          FROM position_snapshots WHERE ticker IS NOT NULL)
    GROUP BY ticker, ROLLUP (week) ORDER BY ALL"""
