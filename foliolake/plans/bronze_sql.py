"""DuckDB reference SQL for the bronze queries."""

from foliolake.plans.shared_sql import (
    VALIDATED_RESPONSES,
    LANDED_RECORDS,
    LINES,
    POSITION_RECORDS,
    folder_day,
    instant,
    number,
    record_lines,
)
from foliolake.schemas import POSITION_FIELDS, SNAPSHOT_SCHEMA


def _normalize_json_type(json_type: str) -> str:
    return f"""CASE WHEN {json_type} = 'VARCHAR' THEN 'string'
        WHEN {json_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower({json_type}) END"""


# Excludes ``line`` because its JSON key order and formatting are unspecified.
LANDED_RECORD_SUMMARIES = f"""
    SELECT response_id, record_no, account_id, dataset, object_key, stamp AS ingested_timestamp,
           CAST(ingested_date AS VARCHAR) AS ingested_date,
           CAST(len(json_keys(record)) AS INTEGER) AS field_count
    FROM {LANDED_RECORDS}"""

RECORD_LOCATIONS_DURING_OUTAGE = f"""
    SELECT response_id, account_id, dataset,
           if(dataset = 'positions', 'dead_letter', 'written') AS status,
           if(dataset = 'positions', 'dead-letters/', '') || object_key AS location,
           count(*) AS records
    FROM {LANDED_RECORDS} GROUP BY ALL"""

SHAPE_VALIDATION_RESULTS = f"""
    SELECT response_id, account_id, dataset, declared_shape, verdict,
           CASE WHEN verdict = 'ok' THEN len(found) END AS records
    FROM {VALIDATED_RESPONSES}"""

CLOSING_SUMMARY_FIELDS = f"""
    WITH closing AS (
        SELECT * FROM {record_lines("account")}
        QUALIFY row_number() OVER (
            PARTITION BY account_id, ingested_date
            ORDER BY string_split(file_path, '/')[-1] DESC, file_id DESC, line_no DESC) = 1)
    SELECT account_id, ingested_date, f.key AS field, {_normalize_json_type("f.type")} AS json_type,
           CASE WHEN json_type = 'number' THEN try_cast(f.value AS DOUBLE) END AS number_value,
           CASE WHEN json_type IN ('string', 'boolean') THEN f.value ->> '$' END AS text_value
    FROM closing, json_each(record) f
    WHERE f.key NOT IN ('ingested_timestamp', 'ingested_date')"""

SCHEMA_VIOLATIONS = rf"""
    WITH rules(field, types, is_required, is_time) AS (VALUES
        ('instrument', ['object'], true, false),
        ('instrument.ticker', ['string'], true, false),
        ('instrument.name', ['string'], false, false),
        ('instrument.isin', ['string'], true, false),
        ('instrument.currency', ['string'], false, false),
        ('createdAt', ['string'], true, true),
        ('initialFillDate', ['string', 'null'], false, true),
        ('quantity', ['number'], true, false),
        ('quantityAvailableForTrading', ['number'], false, false),
        ('averagePrice', ['number'], false, false),
        ('currentPrice', ['number'], false, false),
        ('ppl', ['number'], false, false)),
    checked AS (
        SELECT *, {_normalize_json_type("json_type(record, '$.' || field)")} AS kind,
               record ->> ('$.' || field) AS text
        FROM {POSITION_RECORDS}, rules
        WHERE field NOT LIKE 'instrument.%' OR json_type(record, '$.instrument') = 'OBJECT')
    SELECT file_id, line_no, field, account_id, CASE
        WHEN kind IS NULL THEN if(is_required, 'missing', NULL)
        WHEN NOT list_contains(types, kind) THEN 'type'
        WHEN is_time AND kind = 'string' AND NOT (try_cast(text[:10] AS DATE) IS NOT NULL
            AND regexp_full_match(text,
                '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)'))
        THEN 'format' END AS violation
    FROM checked WHERE violation IS NOT NULL"""

_OUTCOMES = " UNION ALL ".join(
    f"""SELECT ingested_date, '{name}' AS column_name, json_type(record, '$.{path}') AS kind,
               {(number if SNAPSHOT_SCHEMA[name] == "double" else instant)(path)} IS NOT NULL AS is_parsed
        FROM positions"""
    for name, path in POSITION_FIELDS.items()
    if SNAPSHOT_SCHEMA[name] != "string"
)

COERCION_OUTCOMES = f"""
    WITH positions AS MATERIALIZED {POSITION_RECORDS}
    SELECT ingested_date, column_name, count(*) AS line_count,
           count(*) FILTER (kind IS NULL) AS absent,
           count(*) FILTER (kind = 'NULL') AS explicit_null,
           count(*) FILTER (kind != 'NULL' AND NOT is_parsed) AS unparsable,
           count(*) FILTER (is_parsed) AS parsed
    FROM ({_OUTCOMES}) GROUP BY ALL"""

FIELD_INVENTORY = f"""
    WITH RECURSIVE fields AS (
        SELECT file_id, line_no, account_id, ingested_date, CAST(NULL AS VARCHAR) AS field_path,
               CAST(record AS JSON) AS content, 'OBJECT' AS kind
        FROM {POSITION_RECORDS}
        UNION ALL
        SELECT file_id, line_no, account_id, ingested_date, concat_ws('.', field_path, f.key),
               f.value, f.type
        FROM (SELECT * FROM fields WHERE kind = 'OBJECT'), json_each(content) f)
    SELECT field_path, {_normalize_json_type("kind")} AS json_type,
           count(DISTINCT (file_id, line_no)) AS line_count, count(DISTINCT account_id) AS accounts,
           min(ingested_date) AS first_seen, max(ingested_date) AS last_seen,
           field_path IN {("instrument", "walletImpact", *POSITION_FIELDS.values())} AS is_loaded
    FROM fields WHERE field_path IS NOT NULL GROUP BY ALL"""

EMBEDDED_DATE_FORMATS = rf"""
    WITH written AS (
        SELECT *, record ->> '$.ingested_date' AS text,
               CASE WHEN regexp_full_match(text, '\d{{4}}-\d\d-\d\d([ T].+)?', 's')
                    THEN try_cast(text[:10] AS DATE) END AS own_day
        FROM {POSITION_RECORDS})
    SELECT ingested_date AS folder_day,
           CASE WHEN text IS NULL THEN 'missing' WHEN own_day IS NULL THEN 'other'
                WHEN length(text) = 10 THEN 'date' ELSE 'timestamp' END AS date_form,
           count(*) AS line_count, count(DISTINCT file_id) AS files,
           count(*) FILTER (own_day != ingested_date) AS other_day_lines
    FROM written GROUP BY ALL"""

DUPLICATE_FILES = rf"""
    SELECT file_id, account_id, {folder_day("file_path", "positions")} AS ingested_date, file_path,
           first(file_id) OVER (PARTITION BY account_id, ingested_date, body
                                ORDER BY landed_at, file_id) AS original_file_id,
           CAST(len(regexp_extract_all(body, '[^ \t\r\n][^\n]*')) AS INTEGER) AS lines
    FROM bronze_files WHERE ingested_date IS NOT NULL AND lines > 0
    QUALIFY file_id != original_file_id"""

LINE_LOCATIONS_AFTER_COMPACTION = f"""
    WITH dated AS (
        SELECT *, coalesce({folder_day("file_path", "positions")},
                           {folder_day("file_path", "account")}) AS folder_day,
               trim(line, ' ' || chr(9) || chr(13)) AS text
        FROM {LINES})
    SELECT file_id, line_no, account_id, split_part(file_path, '/', 1) AS dataset, file_path,
           folder_day,
           CASE WHEN folder_day = (SELECT max(folder_day) FROM dated) THEN 'loose'
                WHEN json_type(record) = 'OBJECT' THEN 'packed' ELSE 'quarantined' END AS place,
           text AS line
    FROM dated WHERE folder_day IS NOT NULL AND text != ''"""

PARTIAL_ENVELOPES = f"""
    SELECT response_id, account_id, dataset, fetched_at, body ->> '$.nextPage' AS next_page
    FROM {VALIDATED_RESPONSES} WHERE declared_shape = 'items' AND next_page != ''"""
