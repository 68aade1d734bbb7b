"""DuckDB reference SQL for the final streaming results, computed over the full input tables."""

from foliolake.plans.monitoring_sql import PERIOD
from foliolake.plans.shared_sql import (
    CALLS,
    VALIDATED_RESPONSES,
    FACT_COLUMNS,
    LOADED_SILVER,
    POSITION_RECORDS,
    facts,
    flatten_records,
    utc_day,
)

LANDED_COUNTS = f"""
    SELECT account_id, dataset, {utc_day("fetched_at")} AS ingested_date, count(*) AS responses,
           count(*) FILTER (verdict != 'ok') AS rejected,
           CAST(sum(if(verdict = 'ok', len(found), 0)) AS BIGINT) AS records
    FROM {VALIDATED_RESPONSES} GROUP BY ALL"""

SILVER_WITH_LINEAGE = f"""
    SELECT file_id, line_no, * EXCLUDE (file_id, line_no)
    FROM {flatten_records(POSITION_RECORDS, "file_id", "line_no")}"""

CONSECUTIVE_FACTS_FROM_FILES = f"""
    SELECT {FACT_COLUMNS}
    FROM {facts(LOADED_SILVER, compare_if="previous_date = ingested_date - 1")}"""

ACCOUNT_ALARMS = f"""
    SELECT account_id, to_timestamp(period * 300) AS window_start,
           to_timestamp(period * 300 + 300) AS window_end, count(*) AS calls,
           CAST(sum(c.errors) AS BIGINT) AS errors, min(ts) FILTER (c.errors > 0) AS first_error_at
    FROM (SELECT *, {PERIOD} AS period FROM {CALLS}) c
    GROUP BY account_id, period HAVING sum(c.errors) > 0"""

OUTAGES = f"""
    WITH failures AS (
        SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY account_id ORDER BY ts)
                  > 18 * 3600 * 1e6 AS follows_gap
        FROM {CALLS} WHERE errors > 0)
    SELECT account_id, min(ts) AS started_at, max(ts) AS last_failed_at, count(*) AS failed_calls,
           CAST(sum(errors) AS BIGINT) AS errors
    FROM (SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY account_id ORDER BY ts)
                 AS outage FROM failures)
    GROUP BY account_id, outage"""

LATEST_ACCOUNT_VALUES = """
    WITH newest AS (
        SELECT * FROM position_snapshots WHERE ticker IS NOT NULL
        QUALIFY ingested_timestamp = max(ingested_timestamp) OVER (PARTITION BY account_id))
    SELECT account_id, as_of, count(*) AS positions, sum(worth) AS current_value,
           sum(cost) AS total_cost, sum(profit) AS unrealized_profit_loss
    FROM (SELECT account_id, ticker, ingested_timestamp AS as_of, max(current_value) AS worth,
                 max(total_cost) AS cost, max(unrealized_profit_loss) AS profit
          FROM newest GROUP BY ALL)
    GROUP BY ALL"""

PRICE_ALERTS = """
    SELECT account_id, ticker, seen_at, lag(seen_at) OVER w AS previous_at, price,
           lag(price) OVER w AS previous_price,
           (price - previous_price) / previous_price AS move_pct
    FROM (SELECT account_id, ticker, ingested_timestamp AS seen_at, max(current_price) AS price
          FROM position_snapshots
          WHERE ticker IS NOT NULL AND ingested_timestamp IS NOT NULL AND current_price IS NOT NULL
          GROUP BY ALL)
    WINDOW w AS (PARTITION BY account_id, ticker ORDER BY seen_at)
    QUALIFY previous_price > 0 AND abs(move_pct) > 0.050000001"""

SUMMARY_MATCHES = """
    WITH bodies AS (SELECT *, if(json_valid(payload), payload, NULL) AS body FROM api_responses),
    summaries AS (
        SELECT run_id, account_id,
               arg_max(try_cast(body ->> '$.investedValue' AS DOUBLE), response_id) AS summary_value
        FROM bodies WHERE dataset = 'account'
         AND json_type(body, '$.investedValue') IN ('BIGINT', 'UBIGINT', 'DOUBLE') GROUP BY ALL),
    lists AS (
        SELECT run_id, account_id, arg_max(coalesce(list_sum([
                   try_cast(amount AS DOUBLE)
                   FOR amount IN json_extract(body, '$[*].walletImpact.currentValue')
                   IF json_type(amount) IN ('BIGINT', 'UBIGINT', 'DOUBLE')]), 0), response_id)
               AS positions_value
        FROM bodies WHERE dataset = 'positions' AND json_type(body) = 'ARRAY'
         AND list_has_all(['OBJECT'], json_type(body, '$[*]')) GROUP BY ALL)
    SELECT run_id, account_id, summary_value, positions_value,
           CASE WHEN summary_value IS NULL THEN 'no_summary'
                WHEN positions_value IS NULL THEN 'no_positions'
                WHEN abs(summary_value - positions_value) < 0.015 THEN 'match'
                ELSE 'mismatch' END AS status
    FROM summaries FULL JOIN lists USING (run_id, account_id)"""
