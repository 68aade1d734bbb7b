"""Tests for the silver load. All input lines, including corrupt ones, are synthetic."""

import json
from dataclasses import replace

import pytest

from foliolake import schemas
from foliolake.days import DayRange
from foliolake.jobs.ingest import import_files
from foliolake.jobs.runs import Run, RunStopped, stop_after
from foliolake.jobs.silver import import_history, load_silver, reload_ranges
from foliolake.sources.lake import SILVER_TABLE
from tests.builders import (
    at,
    day,
    make_df,
    write_bronze_file,
    make_landed_file,
    make_position_line,
    snapshot,
    snapshots,
    values,
)


@pytest.mark.parametrize(
    ("watermark", "start", "end", "loaded", "after"),
    [
        pytest.param(None, None, None, (6, 6), 5, id="first run"),
        pytest.param(5, None, None, (6, 6), 5, id="same day again"),
        pytest.param(4, None, None, (5, 6), 5, id="next day"),
        pytest.param(2, None, None, (3, 6), 5, id="after an outage"),
        pytest.param(9, None, None, (6, 6), 5, id="watermark in the future"),
        pytest.param(2, None, 4, (3, 6), 5, id="an end alone is ignored"),
        pytest.param(2, 1, 2, (1, 2), 2, id="backfill"),
        pytest.param(2, 4, None, (4, 6), 2, id="open-ended backfill"),
        pytest.param(2, 5, 4, (5, 4), 2, id="reversed backfill"),
    ],
)
def test_run_plans_date_range_and_commits_watermark(
    lake, watermark, start, end, loaded, after
):
    if watermark:
        lake.silver_watermark.write(day(watermark))
    run = Run.plan(
        lake.silver_watermark, day(6), start and day(start), end and day(end)
    )
    run.commit()
    assert run.days == DayRange(*map(day, loaded))
    assert lake.silver_watermark.read() == day(after)


def test_record_loads_as_typed_row_partitioned_by_folder_date(lake):
    record = {
        "instrument": {
            "ticker": "AAA_EQ",
            "name": "Alpha",
            "isin": "XX01",
            "currency": "USD",
        },
        "createdAt": "2024-03-01T10:00:00.000+02:00",
        "quantity": 2.0,
        "quantityAvailableForTrading": 0,
        "quantityInPies": "2.0",
        "currentPrice": "12d",
        "averagePricePaid": 100.5,
        "walletImpact": {
            "currency": "EUR",
            "totalCost": 80,
            "currentValue": 99,
            "fxImpact": None,
        },
        "ingested_timestamp": "2024-03-03 00:00:00+00:00",
        "ingested_date": "2024-03-03",
        "unknown": [1],
    }
    write_bronze_file(lake, "positions/2024/03/02/a.json", json.dumps(record))
    load_silver(lake, day(2))
    assert values(lake.by_name(SILVER_TABLE), *schemas.SNAPSHOT_SCHEMA) == [
        (0, "Alpha", "AAA_EQ", "XX01", at(1, 8), "USD", 100.5, None, 2, 0, 2)
        + ("EUR", 99, None, 80, None, at(3), day(2))
    ]


def test_daily_run_reloads_today_and_late_files_require_backfill(lake):
    def run_load(*day_numbers):
        load_silver(lake, *map(day, day_numbers))
        return (
            "".join(values(lake.by_name(SILVER_TABLE), "ticker")),
            lake.silver_watermark.read(),
        )

    write_bronze_file(lake, "positions/2024/03/01/a.json", make_position_line("A"))
    write_bronze_file(
        lake,
        "positions/2024/03/02/b.json",
        make_position_line("B"),
        make_position_line("B"),
    )
    assert run_load(2) == ("BB", day(1))

    write_bronze_file(lake, "positions/2024/03/02/c.json", make_position_line("C"))
    write_bronze_file(
        lake, "positions/ingested_date=2024-03-04/d.json", make_position_line("D")
    )
    assert run_load(5) == ("BBCD", day(4))

    write_bronze_file(lake, "positions/2024/03/02/late.json", make_position_line("L"))
    assert run_load(7) == ("BBCD", day(4))
    assert run_load(7, 1, 2) == ("ABBCDL", day(4))


def test_quarantines_only_corrupt_lines_and_clears_them_once_fixed(lake):
    path = "positions/2024/03/02/a.json"
    write_bronze_file(
        lake, path, make_position_line("A"), " ", '{"cut": \r', "[1]", "{}"
    )
    report = load_silver(lake, day(2))
    assert (report.rows, report.quarantined) == (2, 2)
    assert values(lake.silver.read(), "line_no", "ticker") == [(1, "A"), (5, None)]
    assert values(lake.quarantine.read(), "file_path", "line_no", "reason", "line") == [
        (path, 3, "invalid_json", '{"cut": '),
        (path, 4, "not_object", "[1]"),
    ]

    write_bronze_file(lake, path, make_position_line("A"))
    load_silver(lake, day(2))
    assert lake.quarantine.read().isEmpty()


def test_empty_or_interrupted_run_does_not_advance_watermark(lake):
    write_bronze_file(lake, "positions/2024/03/02/a.json", "junk")
    assert load_silver(lake, day(2)).rows == 0
    assert not lake.silver.exists()

    write_bronze_file(lake, "positions/2024/03/02/b.json", make_position_line("A"))
    with pytest.raises(RunStopped):
        load_silver(lake, day(2), on_step=stop_after("silver"))
    assert lake.silver_watermark.read() is None


def test_reload_ranges_does_not_affect_other_accounts(spark, lake):
    def ingest_files(*files):
        import_files(
            lake, make_df(spark, schemas.LANDED_FILE_SCHEMA, files), ["positions"]
        )

    path = "positions/2024/03/02/a.json"
    ingest_files(
        *(
            make_landed_file(n, path, make_position_line("A"), "junk", account_id=n)
            for n in (1, 2)
        )
    )
    load_silver(lake, day(2))
    ingest_files(
        *(
            make_landed_file(10 + n, path, make_position_line("LATE"), account_id=n)
            for n in (1, 2)
        )
    )

    ranges = [
        {"account_id": 1, "start_date": day(n), "end_date": day(900)} for n in (-900, 2)
    ]
    report = reload_ranges(
        lake, make_df(spark, schemas.BACKFILL_REQUEST_SCHEMA, ranges), day(9)
    )
    assert (report.days, report.rows) == ([day(2)], 2)
    assert values(lake.silver.read(), "account_id", "ticker") == [
        (1, "A"),
        (1, "LATE"),
        (2, "A"),
    ]
    assert values(lake.quarantine.read(), "account_id") == [1, 2]
    assert lake.silver_watermark.read() == day(1)


def test_load_reports_schema_drift_and_misplaced_files(lake):
    write_bronze_file(
        lake,
        "positions/2024/03/02/a.json",
        make_position_line("A"),
        '{"quantity": null}',
    )
    write_bronze_file(lake, "positions/2024/03/04/a.json", " ")
    misplaced = [
        "2024/03/02/old/a.json",
        "2024/02/30/a.json",
        "2024/a[1].json",
        "unsorted/a.json",
    ]
    for path in misplaced:
        write_bronze_file(
            lake, f"positions/{path}", make_position_line("B"), " ", "junk"
        )

    report = load_silver(lake, day(4), start=day(1), find_warnings=True)
    fields = set(schemas.NUMERIC_FIELDS.values()) - {"currentPrice"}
    assert (report.rows, set(report.empty_fields)) == (2, fields)
    assert [folder[-14:] for folder in report.nested_folders] == ["2024/03/02/old"]
    assert values(
        lake.load_warnings.read(), "kind", "subject", "ingested_date", "line_count"
    ) == [
        *(("absent_field", path, day(2), 2) for path in sorted(fields - {"quantity"})),
        ("nested_file", f"positions/{misplaced[0]}", day(2), 2),
        ("no_data", "", day(3), 0),
        ("no_data", "", day(4), 0),
        *(("stray_file", f"positions/{path}", None, 2) for path in misplaced[1:]),
    ]


def test_long_backfill_loads_every_day(lake):
    for day_number in range(1, 10):
        write_bronze_file(
            lake, f"positions/2024/03/0{day_number}/a.json", make_position_line("A")
        )
    assert load_silver(lake, day(9), start=day(1)).days == list(
        DayRange(day(1), day(9))
    )
    assert lake.by_name(SILVER_TABLE).count() == 9


def test_import_history_defaults_to_plain_account_id(spark, lake):
    lake = replace(lake, plain_account_id=7)
    import_history(lake, snapshots(spark, snapshot("A", 1)).drop("account_id"))
    assert values(lake.by_name(SILVER_TABLE), "account_id", "ticker", "file_id") == [
        (7, "A", None)
    ]
