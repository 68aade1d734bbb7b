"""DuckDB SQL fragments shared by the checks. Table fragments are parenthesised subqueries.

The checks favour readability over performance and share no logic with the Spark
implementation.
"""

FACT_COLUMNS = """account_id, ticker, ingested_date, ingested_timestamp, asset_currency,
    avg_price_paid, close_price, quantity, current_value, fx_impact, total_cost,
    unrealized_profit_loss, open_price, unrealized_profit_loss_pct, price_change,
    daily_return_pct, date_id"""

FIRST_DAY = "(SELECT min(ingested_date) FROM position_snapshots)"
LAST_DAY = "(SELECT max(ingested_date) FROM position_snapshots)"


def utc_day(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"CAST(timezone('UTC', {timestamp}) AS DATE)"


def folder_day(path: str, dataset: str) -> str:
    """Return SQL that extracts the partition date from a dataset's file path."""
    return rf"""coalesce(
        try_cast(replace(regexp_extract({path}, '^{dataset}/(\d{{4}}/\d\d/\d\d)/[^/]+$', 1),
                         '/', '-') AS DATE),
        try_cast(regexp_extract({path}, '^{dataset}/ingested_date=(\d{{4}}-\d\d-\d\d)/[^/]+$', 1)
                 AS DATE))"""


def number(path: str) -> str:
    """Return SQL that parses the value at ``path`` in the JSON ``record`` as a double."""
    text = f"(record ->> '$.{path}')"
    return rf"""CASE WHEN regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"""


def instant(path: str) -> str:
    """Return SQL that parses the value at ``path`` in the JSON ``record`` as a timestamp."""
    text = rf"regexp_replace(record ->> '$.{path}', '^(.{{16}})($|[Z+-])', '\1:00\2')"
    pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    return rf"""try_cast(CASE
        WHEN regexp_full_match({text}, '{pattern}(Z|[+-]\d\d(:?\d\d)?)') THEN {text}
        WHEN regexp_full_match({text}, '{pattern}') THEN {text} || 'Z' END AS TIMESTAMPTZ)"""


LINES = """(
    SELECT *, CASE WHEN json_valid(line) THEN line END AS record
    FROM (SELECT * EXCLUDE (body), unnest(string_split(body, chr(10))) AS line,
                 CAST(generate_subscripts(string_split(body, chr(10)), 1) AS INTEGER) AS line_no
          FROM bronze_files))"""


def record_lines(dataset: str) -> str:
    """Return SQL for a dataset's lines that parse as JSON objects, with their partition date."""
    return f"""(
        SELECT * FROM (SELECT *, {folder_day("file_path", dataset)} AS ingested_date FROM {LINES})
        WHERE ingested_date IS NOT NULL AND json_type(record) = 'OBJECT')"""


POSITION_RECORDS = record_lines("positions")


def flatten_records(records: str, *extra_columns: str) -> str:
    """Return SQL that flattens position records into the silver schema."""
    return f"""(
        SELECT account_id,
               record ->> '$.instrument.name' AS name,
               record ->> '$.instrument.ticker' AS ticker,
               record ->> '$.instrument.isin' AS isin,
               {instant("createdAt")} AS created_at,
               record ->> '$.instrument.currency' AS asset_currency,
               {number("averagePricePaid")} AS avg_price_paid,
               {number("currentPrice")} AS current_price,
               {number("quantity")} AS quantity,
               {number("quantityAvailableForTrading")} AS quantity_available_for_trading,
               {number("quantityInPies")} AS quantity_in_pies,
               record ->> '$.walletImpact.currency' AS account_currency,
               {number("walletImpact.currentValue")} AS current_value,
               {number("walletImpact.fxImpact")} AS fx_impact,
               {number("walletImpact.totalCost")} AS total_cost,
               {number("walletImpact.unrealizedProfitLoss")} AS unrealized_profit_loss,
               {instant("ingested_timestamp")} AS ingested_timestamp,
               {", ".join(["ingested_date", *extra_columns])}
        FROM {records})"""


LOADED_SILVER = flatten_records(POSITION_RECORDS)

VALIDATED_RESPONSES = """(
    SELECT *, CASE WHEN prefix IS NULL THEN 'unregistered'
                   WHEN body IS NULL THEN 'invalid_json'
                   WHEN found IS NULL THEN 'wrong_shape'
                   WHEN len(list_filter(found, lambda r: json_type(r) = 'OBJECT')) < len(found)
                   THEN 'bad_record' ELSE 'ok' END AS verdict
    FROM (SELECT *, CASE
              WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]')
              WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN NULL
              WHEN declared_shape = 'object' THEN [CAST(body AS JSON)]
              WHEN declared_shape = 'items' AND json_type(body, '$.items') IS NULL THEN []
              WHEN declared_shape = 'items' AND json_type(body, '$.items') = 'ARRAY'
              THEN json_extract(body, '$.items[*]') END AS found
          FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body,
                       CASE WHEN prefix IS NOT NULL THEN coalesce(response_shape, 'list') END
                           AS declared_shape
                FROM (SELECT DISTINCT * FROM api_responses)
                LEFT JOIN endpoint_registry USING (dataset))))"""

LANDED_RECORDS = f"""(
    SELECT * REPLACE (json_merge_patch(record, json_object(
        'ingested_timestamp', stamp, 'ingested_date', CAST(ingested_date AS VARCHAR))) AS record)
    FROM (SELECT response_id, account_id, dataset, declared_shape, unnest(found) AS record,
                 CAST(generate_subscripts(found, 1) AS INTEGER) AS record_no,
                 prefix || strftime(clock, '%Y/%m/%d/') || dataset
                     || strftime(clock, '_%Y%m%dT%H%M%S.json') AS object_key,
                 replace(strftime(clock, '%Y-%m-%d %H:%M:%S.%f+00:00'), '.000000', '') AS stamp,
                 CAST(clock AS DATE) AS ingested_date
          FROM (SELECT *, timezone('UTC', fetched_at) AS clock FROM {VALIDATED_RESPONSES})
          WHERE verdict = 'ok'))"""


def daily(snapshots: str = "position_snapshots") -> str:
    """Return SQL for each column's last non-null value per account, ticker and date."""
    closing_columns = (
        "asset_currency avg_price_paid current_price quantity current_value fx_impact total_cost"
        " unrealized_profit_loss"
    ).split()

    def agg_non_null(agg_func: str, column: str) -> str:
        order_by = f"ORDER BY ingested_timestamp NULLS LAST, {column}"
        return f"{agg_func}({column} {order_by}) FILTER ({column} IS NOT NULL)"

    return f"""(
        SELECT account_id, ticker, ingested_date, count(*) AS snapshot_rows,
               max(ingested_timestamp) AS last_stamp,
               {agg_non_null("first", "current_price")} AS open_price,
               {", ".join(f"{agg_non_null('last', column)} AS {column}" for column in closing_columns)}
        FROM {snapshots} WHERE ticker IS NOT NULL GROUP BY account_id, ticker, ingested_date)"""


DAILY = daily()


def facts(
    snapshots: str = "position_snapshots", loads: str = "", compare_if: str = "true"
) -> str:
    """Return SQL for the daily facts.

    ``loads`` is an optional join clause that supplies columns for the ``compare_if`` predicate
    to compare with ``previous_date``.
    """
    return f"""(
        SELECT *, last_stamp AS ingested_timestamp, current_price AS close_price,
               unrealized_profit_loss / nullif(total_cost, 0) AS unrealized_profit_loss_pct,
               CASE WHEN {compare_if} THEN current_price - previous_close END AS price_change,
               price_change / nullif(previous_close, 0) AS daily_return_pct,
               CAST(strftime(ingested_date, '%Y%m%d') AS BIGINT) AS date_id
        FROM (SELECT *, lag(current_price) OVER w AS previous_close,
                     lag(ingested_date) OVER w AS previous_date
              FROM {daily(snapshots)}
              WINDOW w AS (PARTITION BY account_id, ticker ORDER BY ingested_date)) {loads})"""


ENTRIES = """(
    SELECT revision, key AS symbol, value ->> 'broker_ticker' AS ticker, value ->> 'name' AS name,
           value ->> 'sector' AS sector, value ->> 'industry' AS industry,
           value ->> 'asset_type' AS asset_type, coalesce(asset_type = 'etf', false) AS is_etf
    FROM (SELECT revision, unnest(map_entries(CAST(json_extract(document, '$.assets')
                 AS MAP(VARCHAR, JSON))), max_depth := 2) FROM asset_mappings))"""

REVISION_ASSETS = f"""(
    SELECT * FROM {ENTRIES} WHERE ticker IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY revision, ticker ORDER BY symbol) = 1)"""

ASSETS = f"""(
    SELECT ticker, symbol, name, sector, industry, asset_type, is_etf FROM {REVISION_ASSETS}
    WHERE revision = (SELECT max(revision) FROM asset_mappings))"""


def reconciled_assets(ticker_table: str) -> str:
    """Return SQL for the current assets plus placeholders for a table's unmapped tickers."""
    return f"""(
        SELECT * FROM {ASSETS}
        UNION ALL
        SELECT DISTINCT ticker, NULL, NULL, 'Unknown', 'Unknown', 'Unknown', false
        FROM {ticker_table} ANTI JOIN {ASSETS} USING (ticker) WHERE ticker IS NOT NULL)"""


def with_sector(table: str) -> str:
    """Return SQL that adds sector, industry and asset type, each Unknown if null or unmapped."""
    return f"""(
        SELECT r.*, coalesce(sector, 'Unknown') AS sector,
               coalesce(industry, 'Unknown') AS industry,
               coalesce(asset_type, 'Unknown') AS asset_type
        FROM {table} r LEFT JOIN {ASSETS} USING (ticker))"""


def calendar(date_table: str) -> str:
    """Return SQL that builds a date dimension row for each ``full_date``."""
    return f"""(
        SELECT CAST(strftime(full_date, '%Y%m%d') AS BIGINT) AS date_id, full_date,
               CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
               monthname(full_date) AS month_name, CAST(day(full_date) AS INTEGER) AS day,
               CAST(isodow(full_date) - 1 AS INTEGER) AS day_of_week,
               dayname(full_date) AS day_name, CAST(quarter(full_date) AS INTEGER) AS quarter,
               isodow(full_date) >= 6 AS is_weekend
        FROM {date_table})"""


CALLS = "(SELECT DISTINCT * REPLACE (coalesce(errors, 0) AS errors) FROM ingest_log)"

QUOTES = """(
    SELECT * FROM position_snapshots
    WHERE ticker IS NOT NULL AND ingested_timestamp IS NOT NULL AND current_price > 0)"""

PRICES = f"""(
    WITH closes AS (
        SELECT ticker, ingested_date,
               last(current_price ORDER BY ingested_timestamp, current_price) AS close_price
        FROM {QUOTES} GROUP BY ALL)
    SELECT t.*, CASE WHEN isodow(t.ingested_date) <= 5
                     THEN t.close_price / y.close_price - 1 END AS change
    FROM closes t LEFT JOIN closes y
      ON y.ticker = t.ticker AND y.ingested_date = t.ingested_date - 1)"""

RETURNS = f"(SELECT * FROM {PRICES} WHERE change IS NOT NULL)"
