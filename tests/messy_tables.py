"""Generate small input tables with a high proportion of edge cases.

All values are synthetic, including the deliberately malformed JSON strings.
"""

import json
import random
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from foliolake import schemas
from tests.builders import make_arrow_table

ACCOUNTS = [-3, 0, 1, 2, 5, 2**40]
# The last two tickers sort in opposite orders by code point and by UTF-16 code unit.
TICKERS = ["AAA", "aaa", " AAA", "", "BBB", "CCC", "DDD", "FLAT", "￮", "\U0001f600"]
FIRST_DAY = date(2023, 12, 20)
HISTORY_DAYS = 75
FILE_DAYS = [date(2024, 3, day) for day in (2, 3, 5, 6, 9)]
BROKEN_JSON = [
    "null",
    "42",
    '"text"',
    "[]",
    '{"a": 1',
    '{"a": 1} x',
    "{}{}",
    "{'a': 1}",
    "<html>",
]
BROKEN_JSON += ['{"quantity":2},null],"x":[1', '{"a":1},null],"sealed":true} junk']
BROKEN_JSON += ['{"a":1}],"pair":[{"a":2}', '[{"a":1}],null],"x":[1']
QUOTED_NUMBERS = ["2.5", " 7 ", "-1e2", ".5"]
EDGE_CASE_NUMBERS = [
    *QUOTED_NUMBERS,
    "",
    "NaN",
    "12d",
    "1,204.50",
    "1e999",
    True,
    None,
    [1],
    {},
]
INVALID_TIMESTAMPS = ["2024-02-30T10:00:00Z", "2024-03-01 24:00:00"]
EDGE_CASE_TIMESTAMPS = [
    *INVALID_TIMESTAMPS,
    "2024-03-01",
    "2024-03-01T10:00:00",
    "2024-03-01T10:00Z",
    5,
    None,
]


def write(output_dir: Path, seed: int) -> str:
    """Write all ten input tables as Parquet files and return the directory path."""
    rng = random.Random(seed)
    snapshots = _make_snapshots(rng)
    tables = {
        "position_snapshots": (schemas.SNAPSHOT_SCHEMA, snapshots),
        "bronze_files": (schemas.LANDED_FILE_SCHEMA, _make_files(rng)),
        "api_responses": (
            schemas.RESPONSE_SCHEMA,
            _with_duplicates(rng, _make_responses(rng)),
        ),
        "endpoint_registry": (schemas.REGISTRY_SCHEMA, _make_registry()),
        "asset_mappings": (schemas.MAPPING_UPLOAD_SCHEMA, _make_mappings(rng)),
        "ingest_log": (
            schemas.INGEST_LOG_SCHEMA,
            _with_duplicates(rng, _make_ingest_log(rng)),
        ),
        "account_watermarks": (schemas.ACCOUNT_WATERMARK_SCHEMA, _make_watermarks(rng)),
        "backfill_requests": (
            schemas.BACKFILL_REQUEST_SCHEMA,
            _make_backfill_requests(rng),
        ),
        "stored_calendar": (schemas.DIM_DATE_SCHEMA, _make_calendar()),
        "stored_facts": (schemas.FACT_SCHEMA, _make_facts(rng, snapshots)),
    }
    for name, (schema, rows) in tables.items():
        rng.shuffle(rows)
        records = [dict(zip(schema, row, strict=True)) for row in rows]
        pq.write_table(
            make_arrow_table(schema, records), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _make_timestamp(day: date, **offset) -> datetime:
    return datetime.combine(day, time(), UTC) + timedelta(**offset)


def _date_from_offset(day_offset: int) -> date:
    return FIRST_DAY + timedelta(days=day_offset)


def _maybe_edge_case(rng, default, edge_cases, probability=0.12):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _with_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * (len(rows) // 2)


def _make_snapshots(rng):
    prices = dict.fromkeys(TICKERS, 50.0)
    portfolios = {account: {} for account in ACCOUNTS}
    rows = []
    for day_offset in range(HISTORY_DAYS):
        market_return = rng.gauss(0, 0.03)
        for ticker in TICKERS:
            if ticker != "FLAT":
                prices[ticker] *= 1 + market_return + rng.gauss(0, 0.01)
        if day_offset in (20, 41):
            prices["BBB"] /= 3
            for holdings in portfolios.values():
                if "BBB" in holdings:
                    holdings["BBB"] = (holdings["BBB"][0] * 3, holdings["BBB"][1])
        for index, account in enumerate(ACCOUNTS):
            if (
                day_offset == 30
                or rng.random() < 0.15
                or day_offset > HISTORY_DAYS - 14 * (index - 3)
            ):
                continue
            for hour in rng.sample([8, 12, 15, 24], rng.randint(1, 3)):
                _simulate_trades(rng, portfolios[account])
                timestamp = _maybe_edge_case(
                    rng,
                    _make_timestamp(
                        _date_from_offset(day_offset), hours=hour, seconds=index % 2
                    ),
                    [None],
                    0.06,
                )
                for ticker, position in portfolios[account].items():
                    for _ in range(rng.choice([1, 1, 1, 2])):
                        row = _make_snapshot_row(rng, ticker, prices[ticker], *position)
                        rows.append(
                            (account, *row, timestamp, _date_from_offset(day_offset))
                        )
    singleton_row = (
        9,
        *_make_snapshot_row(rng, "LONE", 10.0, 1.0, 10.0),
        _make_timestamp(_date_from_offset(3)),
        _date_from_offset(3),
    )
    return [*_with_duplicates(rng, rows), singleton_row]


def _simulate_trades(rng, holdings):
    for ticker in TICKERS:
        if ticker in holdings and rng.random() < 0.04:
            del holdings[ticker]
        elif rng.random() < 0.08:
            holdings[ticker] = (
                rng.choice([0.5, 1.0, 2.0, 8.0]),
                rng.choice([16.0, 64.0, 100.0]),
            )


def _make_snapshot_row(rng, ticker, price, quantity, cost):
    def maybe_corrupt(value, probability=0.1):
        return _maybe_edge_case(
            rng, value, [None, None, 0.0, -value, value * 128], probability
        )

    market_value = round(quantity * price * 4) / 4
    isin = f"X{(TICKERS + ['LONE']).index(ticker) // 3}"
    return (
        rng.choice([None, "Älpha", "Beta Fund"]),
        _maybe_edge_case(rng, ticker, [None], 0.02),
        _maybe_edge_case(
            rng, isin, [None, "LINK" if ticker in ("AAA", "BBB") else None]
        ),
        _maybe_edge_case(rng, _make_timestamp(FIRST_DAY), [None]),
        rng.choice(["EUR", "EUR", "GBX", "GBP", "usd", None]),
        maybe_corrupt(cost / quantity, 0.03),
        maybe_corrupt(price, 0.1 if ticker in ("AAA", "aaa", "") else 0),
        maybe_corrupt(quantity, 0.04),
        maybe_corrupt(quantity),
        maybe_corrupt(0.0),
        _maybe_edge_case(rng, "EUR", [None]),
        maybe_corrupt(market_value),
        maybe_corrupt(1.5, 0.5),
        maybe_corrupt(cost),
        maybe_corrupt(market_value - cost),
    )


def _make_facts(rng, snapshots):
    """Build close-price-only facts, including duplicates, misdated rows and one isolated date."""

    def make_fact(account, ticker, day, close_price):
        fields = {"account_id": account, "ticker": ticker, "ingested_date": day}
        fields |= {"close_price": close_price, "date_id": int(f"{day:%Y%m%d}")}
        return tuple(map(fields.get, schemas.FACT_SCHEMA))

    rows = (
        dict(zip(schemas.SNAPSHOT_SCHEMA, row, strict=True))
        for row in rng.sample(snapshots, 300)
    )
    facts = [
        make_fact(
            row["account_id"],
            row["ticker"],
            row["ingested_date"] + delay,
            row["current_price"],
        )
        for row in rows
        for delay in [timedelta(days=rng.choice([0, 0, 0, 1]))]
        if row["ticker"] is not None
    ]
    return [
        *_with_duplicates(rng, facts),
        make_fact(1, "GONE", _date_from_offset(-9), None),
    ]


def _make_position(rng, day=None):
    def make_number():
        return _maybe_edge_case(
            rng, rng.choice([0, 3, 12.25, 99.5, 1e-7]), EDGE_CASE_NUMBERS
        )

    def maybe_corrupt(fields):
        sampled_fields = {
            name: value for name, value in fields.items() if rng.random() > 0.06
        }
        return _maybe_edge_case(
            rng, sampled_fields, ["hidden", None, [sampled_fields], 1], 0.08
        )

    ticker = rng.choice([*TICKERS[:5], None])
    instrument = {"ticker": ticker, "name": 'Q "\n', "isin": "X1", "currency": "GBX"}
    amount_fields = ("totalCost", "currentValue", "unrealizedProfitLoss", "fxImpact")
    record = {
        "instrument": maybe_corrupt(instrument),
        "createdAt": _maybe_edge_case(
            rng, "2023-05-08T09:14:42.000+03:00", EDGE_CASE_TIMESTAMPS, 0.3
        ),
        "quantity": make_number(),
        "quantityAvailableForTrading": make_number(),
        "quantityInPies": make_number(),
        "currentPrice": make_number(),
        "averagePricePaid": make_number(),
        "walletImpact": maybe_corrupt(
            {"currency": "EUR"} | {name: make_number() for name in amount_fields}
        ),
    }
    if day:
        timestamp = _make_timestamp(
            day, hours=rng.choice([8, 16]), microseconds=rng.choice([0, 250])
        )
        record["ingested_timestamp"] = _maybe_edge_case(
            rng, str(timestamp), EDGE_CASE_TIMESTAMPS
        )
        edge_case_dates = [
            str(timestamp),
            "2024-03-01",
            "2024-02-30",
            f"{day}T",
            f" {day}",
            None,
            20240301,
        ]
        record["ingested_date"] = _maybe_edge_case(rng, str(day), edge_case_dates, 0.4)
    extra_fields = [
        {"Quantity": 1},
        {"a": {"b": {"c": {"d": {"e": [{"f": 1}]}}}}, "a.b": {}},
        {"ppl": "1", "averagePrice": None},
        {
            "initialFillDate": rng.choice(
                [*EDGE_CASE_TIMESTAMPS, "2024-01-01T00:00:00Z"]
            )
        },
        {"ingested_date": "old"},
    ]
    record |= _maybe_edge_case(rng, {}, extra_fields, 0.3)
    return {name: value for name, value in record.items() if rng.random() > 0.05}


def _make_summary(rng):
    invested = rng.choice([0, 3, 12.25, 12.26, "3", None])
    margin = rng.random() < 0.5
    return {
        "investedValue": invested,
        "margin": margin,
        "tags": [],
        "é": {},
        "name": "a\tb",
    }


def _make_files(rng):
    rows = []
    for file_id in range(220):
        day, dataset = rng.choice(FILE_DAYS), rng.choice(
            ["positions", "positions", "account"]
        )
        partition_dir = _maybe_edge_case(
            rng, f"{day:%Y/%m/%d}", [f"ingested_date={day}"]
        )
        partition_dir = _maybe_edge_case(
            rng, partition_dir, ["2024/02/30", "unsorted", f"{partition_dir}/more"]
        )
        root = _maybe_edge_case(rng, "", ["dead-letters/"], 0.3)
        path = f"{root}{dataset}/{partition_dir}/{rng.choice('aB')}.json"
        lines = [
            _maybe_edge_case(
                rng,
                json.dumps(
                    _make_position(rng, day)
                    if dataset == "positions"
                    else _make_summary(rng)
                ),
                [*BROKEN_JSON, "", " \t", " {} "],
                0.2,
            )
            for _ in range(rng.randint(0, 5))
        ]
        landed_at = _make_timestamp(
            day, days=rng.choice([-1, 0, 0, 0, 1, 2, 4]), hours=rng.choice([0, 23.99])
        )
        body = rng.choice(["\n", "\n", "\r\n"]).join(lines + lines[:1])
        rows.append((file_id, rng.choice([*ACCOUNTS[:3], 77]), path, landed_at, body))
    return rows


def _make_responses(rng):
    rows = []
    for response_id in range(150):
        positions = [_make_position(rng) for _ in range(rng.randint(0, 3))]
        envelope = {"items": positions, "nextPage": rng.choice([None, "", "page-2"])}
        bodies = {
            "positions": positions,
            "account": _make_summary(rng),
            "dividends": envelope,
        }
        dataset = _maybe_edge_case(
            rng, rng.choice(list(bodies)), ["watchlist", "Positions", "orders"]
        )
        edge_case_bodies = [
            *bodies.values(),
            {"items": None},
            {"items": {}},
            {},
            [{}, None],
            [[]],
        ]
        body = _maybe_edge_case(
            rng, bodies.get(dataset, positions), edge_case_bodies, 0.25
        )
        text = json.dumps(body, indent=rng.choice([None, 2]))
        payload = _maybe_edge_case(rng, text, [*BROKEN_JSON, "", None])
        hours = rng.choice([-1, 0, 2.5])
        microseconds = rng.choice([0, -1])
        fetched_at = _make_timestamp(
            date(2024, 3, 10), hours=hours, microseconds=microseconds
        )
        run_id = rng.randint(1, 15)
        account = rng.choice(ACCOUNTS[:3])
        rows.append((response_id, run_id, account, dataset, fetched_at, payload))
    return rows


def _make_registry():
    return [
        ("positions", "list", "positions/"),
        ("account", "object", "account/"),
        ("dividends", "items", "history/shared/"),
        ("watchlist", None, "history/shared/"),
    ]


def _make_mappings(rng):
    def make_entry():
        fields = {
            "broker_ticker": rng.choice([*TICKERS, "UNHELD", None]),
            "name": "Some name",
            "sector": rng.choice(["Tech", "tech ", "Energy", "Unknown", "All", None]),
            "industry": rng.choice(["Chips", None]),
            "asset_type": rng.choice(["etf", "ETF", "stock", None]),
            "extra": [1],
        }
        return {name: value for name, value in fields.items() if rng.random() > 0.08}

    def make_document():
        symbols = rng.sample([*TICKERS, "S1", "S2", "S3"], 11)
        return json.dumps(
            {"assets": {symbol: make_entry() for symbol in symbols}}, indent=2
        )

    uploads = {1: 10, 2: 45, 5: 25, 9: 60}
    return [
        (
            revision,
            _make_timestamp(_date_from_offset(day_offset), hours=23),
            make_document(),
        )
        for revision, day_offset in uploads.items()
    ]


def _make_ingest_log(rng):
    rows = []
    minutes = [
        -5,
        -0.001,
        0,
        5,
        440,
        499.99,
        500,
        559.99,
        560,
        740,
        800,
        930,
        990,
        1080,
        1435,
    ]
    for run_id in range(500):
        account = rng.choice([*ACCOUNTS, 1, 1, 88])
        day_near_dst_change = date(2024, 3, 29) + timedelta(rng.randint(0, 4))
        day = rng.choice([_date_from_offset(rng.randint(-2, 12)), day_near_dst_change])
        for dataset in ("account", "positions", "other")[: rng.randint(1, 3)]:
            rows.append(
                (
                    run_id,
                    account,
                    rng.choice(["open", None]),
                    dataset,
                    _make_timestamp(day, minutes=rng.choice(minutes)),
                    rng.choice([0, 4, 9, None]),
                    rng.choice([0.385, 0.5, rng.random(), None]),
                    rng.choice([0.1, 0.005, None]),
                    rng.choice([0, 0, 0, 0, None, 1, 2, -1]),
                    rng.choice([None, "timeout", "Timeout", "line\nbreak"]),
                )
            )
    return rows


def _make_watermarks(rng):
    return [
        (
            account,
            stage,
            _date_from_offset(rng.randint(HISTORY_DAYS - 25, HISTORY_DAYS + 8)),
        )
        for account in [*ACCOUNTS, 99]
        for stage in ("silver", "gold", "archive")
        if rng.random() < 0.8
    ]


def _make_backfill_requests(rng):
    def make_date_bound():
        return _maybe_edge_case(
            rng,
            _date_from_offset(rng.randint(-10, HISTORY_DAYS + 10)),
            [None, _date_from_offset(-800)],
            0.2,
        )

    return [
        (
            request_id,
            rng.choice([*ACCOUNTS, 99]),
            rng.choice(["gold", "gold", "silver"]),
            _make_timestamp(_date_from_offset(rng.choice([40, 80])), hours=23),
            make_date_bound(),
            make_date_bound(),
        )
        for request_id in range(60)
    ]


def _make_calendar():
    return [(20240101, date(2024, 1, 1), 2024, 1, "Jan", 1, 0, "Mon", 1, True)]
