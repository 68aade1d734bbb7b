"""DuckDB reference SQL for the dimension queries."""

from foliolake.plans.shared_sql import (
    ASSETS,
    DAILY,
    ENTRIES,
    REVISION_ASSETS,
    calendar,
    reconciled_assets,
    utc_day,
)

MAPPED_ASSETS = f"SELECT * FROM {ASSETS}"

_ALL_KNOWN_TICKERS = (
    f"(SELECT ticker FROM position_snapshots UNION SELECT ticker FROM {ENTRIES})"
)

RECONCILED_ASSETS = f"SELECT * FROM {reconciled_assets(_ALL_KNOWN_TICKERS)}"

EXTENDED_CALENDAR = f"""
    WITH ranges AS (
        SELECT account_id, start_date, coalesce(end_date, {utc_day("requested_at")}) AS last_day
        FROM backfill_requests WHERE stage = 'gold'),
    covered AS (
        SELECT DISTINCT CAST(unnest(generate_series(start_date, last_day, INTERVAL 1 DAY)) AS DATE)
               AS full_date
        FROM ranges r WHERE EXISTS (
            SELECT 1 FROM position_snapshots s
            WHERE s.account_id = r.account_id AND ingested_date BETWEEN start_date AND last_day))
    SELECT * FROM stored_calendar
    UNION ALL SELECT * FROM {calendar("covered")} ANTI JOIN stored_calendar USING (date_id)"""


def _most_frequent(column: str) -> str:
    return f"""(SELECT {column} FROM position_snapshots o
        WHERE o.ticker = s.ticker AND {column} IS NOT NULL
        GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1)"""


UNMAPPED_TICKERS = f"""
    SELECT ticker, {_most_frequent("o.name")} AS name, {_most_frequent("o.isin")} AS isin,
           s.* EXCLUDE (ticker)
    FROM (SELECT ticker, count(*) AS snapshot_rows, count(DISTINCT account_id) AS accounts,
                 min(ingested_date) AS first_seen, max(ingested_date) AS last_seen
          FROM position_snapshots ANTI JOIN {ASSETS} USING (ticker)
          WHERE ticker IS NOT NULL GROUP BY ticker) s"""

RESTATED_VALUE = f"""
    WITH dated AS (
        SELECT *, (SELECT max(revision) FROM asset_mappings
                   WHERE {utc_day("uploaded_at")} <= ingested_date) AS revision
        FROM {DAILY})
    SELECT ingested_date, coalesce(past.sector, 'Unknown') AS sector_then,
           coalesce(present.sector, 'Unknown') AS sector_now, count(*) AS positions,
           count(DISTINCT ticker) AS tickers, count(DISTINCT account_id) AS accounts,
           sum(current_value) AS moved_value
    FROM dated LEFT JOIN {REVISION_ASSETS} past USING (revision, ticker)
    LEFT JOIN {ASSETS} present USING (ticker)
    WHERE sector_then != sector_now GROUP BY ALL"""

INSTRUMENTS = """
    WITH RECURSIVE
    seen AS (SELECT DISTINCT ticker, isin, account_id FROM position_snapshots
             WHERE ticker IS NOT NULL),
    listings AS (SELECT DISTINCT ticker, isin FROM seen),
    reach(ticker, other) AS (
        SELECT ticker, ticker FROM listings
        UNION
        SELECT r.ticker, b.ticker FROM reach r JOIN listings a ON a.ticker = r.other
        JOIN listings b ON b.isin = a.isin),
    named AS (SELECT ticker, min(other) AS instrument FROM reach GROUP BY ALL)
    SELECT ticker, instrument, tickers, isins, accounts FROM named
    JOIN (SELECT instrument, count(DISTINCT ticker) AS tickers, count(DISTINCT isin) AS isins,
                 count(DISTINCT account_id) AS accounts
          FROM seen JOIN named USING (ticker) GROUP BY ALL) USING (instrument)"""

CHANGES_BY_REVISION = f"""
    WITH documents AS (
        SELECT revision, coalesce([json_keys(entry) FOR entry IN map_values(
            CAST(json_extract(document, '$.assets') AS MAP(VARCHAR, JSON)))], []) AS names
        FROM asset_mappings),
    checks AS (
        SELECT revision, list_contains(flatten(names), 'broker_ticker') AS accepted,
               len(names) AS entries,
               len([1 FOR fields IN names IF NOT list_has_all(
                   fields, ['broker_ticker', 'name', 'sector', 'industry', 'asset_type'])])
                   AS incomplete
        FROM documents),
    assets AS (
        SELECT revision, ticker, [symbol, name, sector, industry, asset_type] AS asset
        FROM {REVISION_ASSETS}),
    earlier AS (
        SELECT c.revision, ticker, asset AS old FROM checks c JOIN assets a ON a.revision = (
            SELECT max(revision) FROM checks WHERE accepted AND revision < c.revision)),
    pairs AS (
        SELECT *, old IS NOT NULL AND old IS DISTINCT FROM asset AS is_altered
        FROM assets FULL JOIN earlier USING (revision, ticker)),
    counts AS (
        SELECT revision, accepted, entries, incomplete, count(asset) AS tickers,
               count(asset) FILTER (old IS NULL) AS added,
               count(old) FILTER (asset IS NULL) AS dropped,
               count(asset) FILTER (is_altered) AS changed
        FROM checks LEFT JOIN pairs USING (revision) GROUP BY ALL)
    SELECT *,
           (SELECT count(DISTINCT ticker) FROM position_snapshots WHERE ticker NOT IN (
                SELECT ticker FROM assets WHERE revision = c.revision)) AS unmapped,
           (SELECT count(DISTINCT account_id) FROM position_snapshots JOIN pairs USING (ticker)
            WHERE is_altered AND revision = c.revision) AS accounts_affected
    FROM counts c"""
