"""Tests for loading the star schema and other gold tables, and recovering interrupted runs."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from foliolake import schemas
from foliolake.days import DayRange
from foliolake.jobs import accounts, dimensions
from foliolake.jobs.gold import import_facts, load_gold
from foliolake.jobs.mapping_gate import gate_mappings
from foliolake.jobs.positions import upsert_current_positions
from foliolake.jobs.repair import audit_gold, repair_gold
from foliolake.jobs.runs import RunStopped, stop_after
from foliolake.jobs.silver import import_history, load_silver
from foliolake.jobs.workflow import refresh
from foliolake.operators.calendar import build_calendar_rows, build_date_range
from foliolake.operators.facts import build_position_facts
from foliolake.reports.gold_quality import audit_facts_by_day
from foliolake.sources.lake import ASSET_TABLE, CALENDAR_TABLE, FACT_TABLE, Lake
from foliolake.sources.mapping import read_mapping
from tests.builders import (
    at,
    list_data_files,
    day,
    make_df,
    write_bronze_file,
    mapping,
    make_mapping_json,
    make_position_line,
    snapshot,
    snapshots,
    values,
)
from tests.compare import assert_same_rows


def test_calendar_includes_leap_day_and_starts_week_on_monday(spark):
    calendar_df = build_calendar_rows(build_date_range(spark, DayRange(day(0), day(4))))
    assert values(calendar_df, *schemas.DIM_DATE_SCHEMA) == [
        (20240229, day(0), 2024, 2, "February", 29, 3, "Thursday", 1, False),
        (20240301, day(1), 2024, 3, "March", 1, 4, "Friday", 1, False),
        (20240302, day(2), 2024, 3, "March", 2, 5, "Saturday", 1, True),
        (20240303, day(3), 2024, 3, "March", 3, 6, "Sunday", 1, True),
        (20240304, day(4), 2024, 3, "March", 4, 0, "Monday", 1, False),
    ]


def test_extend_calendar_adds_missing_dates_and_preserves_existing_rows(spark, lake):
    holiday = {"date_id": 20240301, "full_date": day(1), "day_name": "Holiday"}
    dimensions.import_calendar(lake, make_df(spark, schemas.DIM_DATE_SCHEMA, [holiday]))
    for _ in range(2):
        dimensions.extend_calendar(
            lake, build_date_range(spark, DayRange(day(1), day(2)))
        )
    assert values(lake.by_name(CALENDAR_TABLE), "day_name") == ["Holiday", "Saturday"]


def test_placeholder_assets_are_created_and_retained_until_mapped(spark, lake):
    def run_refresh(held_tickers, **sectors):
        mapping_df = mapping(spark, make_mapping_json(**sectors))
        snapshots_df = snapshots(
            spark, *(snapshot(ticker, 1) for ticker in held_tickers)
        )
        unmapped_count = dimensions.refresh_assets(lake, mapping_df, snapshots_df)
        return unmapped_count, dict(
            values(lake.by_name(ASSET_TABLE), "ticker", "sector")
        )

    assert run_refresh(["B", "C", None], A="Tech") == (
        2,
        {"A": "Tech", "B": "Unknown", "C": "Unknown"},
    )
    assert run_refresh(["B"], B="Food") == (
        2,
        {"A": "Unknown", "B": "Food", "C": "Unknown"},
    )


def test_mapping_entries_with_missing_or_duplicate_ticker_are_rejected(spark, lake):
    mapping_json = """{"assets": {
        "B": {"broker_ticker": "X", "asset_type": "stock"},
        "A": {"broker_ticker": "X", "asset_type": "etf"},
        "C": {"broker_ticker": "Y", "asset_type": "ETF"},
        "D": {"broker_ticker": "Z"},
        "E": {"name": "No ticker"}}}"""
    dimensions.refresh_assets(lake, mapping(spark, mapping_json))
    assets = values(lake.dim_asset.read(), "symbol", "is_etf")
    assert assets == [("A", True), ("C", False), ("D", False)]
    rejects = values(lake.rejected_entries.read(), "symbol", "reason")
    assert rejects == [("B", "duplicate_ticker"), ("E", "no_ticker")]


def test_malformed_mapping_leaves_gold_unchanged(spark, lake):
    snapshots_df = snapshots(spark, snapshot("A", 1), snapshot("A", 2))
    load_gold(lake, mapping(spark), day(1), snapshots=snapshots_df)
    files_before = list_data_files(lake.gold_root)
    # These malformed documents are synthetic test data.
    for mapping_json in ('{"assets": {"A": {', '{"symbols": {}}', '{"assets": []}'):
        with pytest.raises(PySparkException, match="asset mapping"):
            load_gold(
                lake, mapping(spark, mapping_json), day(2), snapshots=snapshots_df
            )
    assert list_data_files(lake.gold_root) == files_before
    assert lake.gold_watermark.read() == day(0)


def test_asset_dimension_is_rebuilt_from_facts_after_interrupted_overwrite(spark, lake):
    snapshots_df = snapshots(spark, snapshot("SOLD", 1), snapshot("A", 5))
    load_gold(lake, mapping(spark), day(1), start=day(1), snapshots=snapshots_df)
    for file in list_data_files(lake.dim_asset.path):
        file.unlink()
    load_gold(lake, mapping(spark), day(5), snapshots=snapshots_df)
    assert values(lake.by_name(ASSET_TABLE), "ticker") == ["A", "SOLD"]


def test_lake_root_accepts_uri_with_spaces(spark, lake, tmp_path):
    root = tmp_path / "my lake"
    write_bronze_file(
        Lake.at(spark, str(root)),
        "positions/2024/03/01/a b.json",
        make_position_line("A"),
        "[]",
    )
    lake = Lake.at(spark, f"file://{root}", database=lake.database)
    for _ in range(2):
        refresh(lake, mapping(spark), day(1))
    assert values(lake.by_name(FACT_TABLE), "ticker") == ["A"]
    assert values(lake.quarantine.read(), "file_path") == [
        "positions/2024/03/01/a b.json"
    ]


def test_load_gold_is_noop_without_snapshots_in_range(spark, lake):
    yesterday_df = snapshots(spark, snapshot("A", 1))
    assert not load_gold(
        lake, mapping(spark), day(2), snapshots=yesterday_df
    ).found_snapshots
    assert not list_data_files(lake.gold_root)
    assert lake.gold_watermark.read() is None


def test_lookback_day_is_used_for_returns_but_not_written(spark, lake):
    df = snapshots(
        spark, snapshot("A", 1, 10), *(snapshot(ticker, 2, 11) for ticker in "ZAM")
    )
    load_gold(lake, mapping(spark), day(2), snapshots=df)
    assert values(
        lake.by_name(FACT_TABLE), "ticker", "date_id", "daily_return_pct"
    ) == [
        ("A", 20240302, 0.1),
        ("M", 20240302, None),
        ("Z", 20240302, None),
    ]
    (file,) = list_data_files(lake.facts.path)
    assert pq.ParquetFile(file).read()["ticker"].to_pylist() == ["A", "M", "Z"]


def test_refresh_resumes_after_interruption_at_each_step(spark, lake):
    write_bronze_file(lake, "positions/2024/03/01/a.json", make_position_line("A", 10))
    write_bronze_file(
        lake,
        "positions/2024/03/02/a.json",
        make_position_line("A", 12),
        make_position_line("NEW"),
    )
    lake.silver_watermark.write(day(0))
    lake.gold_watermark.write(day(0))

    def get_pipeline_state():
        tables = (lake.silver, lake.dim_asset, lake.dim_date, lake.facts)
        watermarks = (lake.silver_watermark, lake.gold_watermark)
        return [table.exists() for table in tables], [
            wm.read() == day(1) for wm in watermarks
        ]

    expected = {
        "silver": ([True, False, False, False], [False, False]),
        "dimensions": ([True, True, True, False], [True, False]),
        "facts": ([True, True, True, True], [True, False]),
    }
    for step, state in expected.items():
        with pytest.raises(RunStopped):
            refresh(lake, mapping(spark), day(2), on_step=stop_after(step))
        assert get_pipeline_state() == state

    assert refresh(lake, mapping(spark), day(2)).gold.unmapped_tickers == 1
    assert get_pipeline_state() == ([True] * 4, [True] * 2)
    facts = values(lake.facts.read(), "ticker", "price_change")
    assert facts == [("A", None), ("A", 2), ("NEW", None)]


def make_priced_snapshots(spark, base_price):
    rows = (
        snapshot("A", n, base_price + n, account_id=a)
        for a in (1, 2, 3)
        for n in (1, 2, 3)
    )
    return snapshots(spark, *rows)


def test_backfill_replaces_only_requested_accounts_and_dates(spark, lake):
    load_gold(
        lake,
        mapping(spark),
        day(3),
        start=day(1),
        snapshots=make_priced_snapshots(spark, 0),
    )
    requests = [
        (1, 1, "gold", at(3), day(2), None),
        (2, 1, "gold", at(4), day(3), day(3)),
        (3, 2, "gold", at(4), day(3), day(1)),
        (4, 2, "gold", at(4), None, day(3)),
        (5, 3, "silver", at(4), day(1), day(3)),
    ]
    requests = make_df(spark, schemas.BACKFILL_REQUEST_SCHEMA, requests)
    accounts.process_backfill_requests(
        lake, make_priced_snapshots(spark, 100), requests, mapping(spark), day(4)
    )

    facts_df = lake.by_name(FACT_TABLE)
    restated_df = facts_df.filter("close_price > 100")
    assert facts_df.count() == 9
    assert values(
        restated_df, "account_id", "ingested_date", "request_id", "price_change"
    ) == [
        (1, day(2), 1, 1),
        (1, day(3), 2, 1),
    ]
    assert lake.gold_watermark.read() is None


def test_accounts_catch_up_from_their_own_watermarks(spark, lake):
    watermarks = [
        (1, "gold", day(1)),
        (2, "gold", day(9)),
        (4, "gold", day(1)),
        (3, "silver", day(0)),
    ]
    accounts.upsert_watermarks(
        lake, make_df(spark, schemas.ACCOUNT_WATERMARK_SCHEMA, watermarks)
    )
    accounts.catch_up(lake, make_priced_snapshots(spark, 0), mapping(spark), day(3))

    loaded = values(lake.facts.read(), "account_id", "ingested_date")
    assert loaded == [(1, day(2)), (1, day(3)), (2, day(3)), (3, day(3))]
    assert values(
        lake.account_watermarks.read(), *schemas.ACCOUNT_WATERMARK_SCHEMA
    ) == [
        (1, "gold", day(2)),
        (2, "gold", day(2)),
        (3, "gold", day(2)),
        (3, "silver", day(0)),
        (4, "gold", day(1)),
    ]


def test_upsert_current_positions_applies_only_newer_snapshots(spark, lake):
    def upsert(*rows):
        actions_df = upsert_current_positions(lake, snapshots(spark, *rows))
        return dict(values(actions_df, "ticker", "action"))

    upsert(
        snapshot("HELD", 2, 5), snapshot("SOLD", 2), snapshot("OTHER", 2, account_id=2)
    )
    updates = (
        snapshot("HELD", 3, None),
        snapshot("NEW", 3),
        snapshot("STALE", 1, account_id=2),
    )
    expected = {
        "HELD": "updated",
        "SOLD": "deleted",
        "NEW": "inserted",
        "OTHER": "kept",
    }
    assert upsert(*updates) == expected
    stored = values(lake.current_positions.read(), "ticker", "current_price")
    assert stored == [("HELD", None), ("NEW", 1), ("OTHER", 1)]

    files_before = list_data_files(lake.gold_root)
    assert set(upsert(*updates).values()) == {"kept"}
    assert list_data_files(lake.gold_root) == files_before


def test_audit_detects_missing_stale_duplicate_and_orphaned_facts(spark):
    loaded_rows = [snapshot("A", n) for n in (1, 2, 4)] + [snapshot("ORPHAN", 5)]
    facts_df = build_position_facts(snapshots(spark, *loaded_rows))
    late_rows = [
        snapshot("A", 1),
        snapshot(None, 1),
        snapshot("A", 2, hour=16),
        snapshot("A", 3),
    ]
    audit_df = audit_facts_by_day(
        silver=snapshots(spark, *loaded_rows, *late_rows),
        facts=facts_df.union(facts_df.filter(facts_df.ingested_date == day(4))),
        dim_asset=mapping(spark),
        dim_date=build_calendar_rows(build_date_range(spark, DayRange(day(1), day(5)))),
    )
    columns = ("missing", "stale", "doubled", "orphaned", "needs_backfill")
    assert values(audit_df, "ingested_date", *columns) == [
        (day(1), 0, 0, 0, 0, False),
        (day(2), 0, 1, 0, 0, True),
        (day(3), 1, 0, 0, 0, True),
        (day(4), 0, 0, 1, 0, True),
        (day(5), 0, 0, 0, 1, True),
    ]


def test_repair_reloads_each_stale_partition_and_the_following_day(spark, lake):
    for n in range(1, 6):
        write_bronze_file(
            lake,
            f"positions/2024/03/0{n}/a.json",
            make_position_line("A", n * 10, at(n, 8)),
        )
    refresh(lake, mapping(spark), day(5), start=day(1))
    files_before = list_data_files(lake.facts.path)
    for n in (2, 5):
        write_bronze_file(
            lake,
            f"positions/2024/03/0{n}/late.json",
            make_position_line("A", n * 10 + 1, at(n, 16)),
        )
    load_silver(lake, day(5), start=day(1))

    assert repair_gold(lake, mapping(spark), day(5)).stale_days == [
        day(2),
        day(3),
        day(5),
    ]
    facts = values(lake.facts.read(), "close_price", "price_change")
    assert facts == [(10, None), (21, 11), (30, 9), (40, 10), (51, 11)]
    unchanged_partitions = {
        f.parent.name for f in files_before & list_data_files(lake.facts.path)
    }
    assert unchanged_partitions == {
        f"ingested_date={day(1)}",
        f"ingested_date={day(4)}",
    }
    assert repair_gold(lake, mapping(spark), day(5)).stale_days == []


@pytest.mark.parametrize("since", [day(-9), day(3)])
def test_price_correction_is_detected_and_propagated_across_date_gap(
    spark, lake, since
):
    def load_prices(third_day_price):
        prices = {1: 8, 3: third_day_price, 6: 20, 9: 25}
        import_history(
            lake, snapshots(spark, *(snapshot("A", *item) for item in prices.items()))
        )

    load_prices(10)
    load_gold(lake, mapping(spark), day(9), start=day(1))
    load_prices(15)
    assert values(audit_gold(lake, since).filter("stale > 0"), "ingested_date") == [
        day(3),
        day(6),
    ]

    assert repair_gold(lake, mapping(spark), day(9), since).replaced == 2
    assert values(lake.facts.read(), "close_price", "price_change") == [
        (8, None),
        (15, 7),
        (20, 5),
        (25, 5),
    ]


def test_repair_matches_full_load_and_archives_removed_facts(spark, lake):
    history_df = snapshots(spark, *(snapshot("A", n, n * 10) for n in (1, 2, 4, 5)))
    expected_df = build_position_facts(history_df).select(*schemas.FACT_SCHEMA)
    orphan_df = build_position_facts(snapshots(spark, snapshot("GONE", 7))).select(
        *schemas.FACT_SCHEMA
    )
    by_day = {
        n: expected_df.filter(expected_df.ingested_date == day(n)) for n in (1, 2, 5)
    }
    import_history(lake, history_df)
    import_facts(
        lake,
        by_day[1].union(by_day[2]).union(by_day[2]).union(by_day[5]).union(orphan_df),
    )

    report = repair_gold(lake, mapping(spark), day(9))
    assert (report.inserted, report.replaced, report.deleted) == (1, 1, 1)
    assert_same_rows(lake.by_name(FACT_TABLE).select(*schemas.FACT_SCHEMA), expected_df)
    assert values(lake.removed_facts.read(), "ticker") == ["A", "A", "GONE"]
    assert audit_gold(lake).filter("needs_backfill").isEmpty()

    files_before = list_data_files(lake.gold_root)
    assert repair_gold(lake, mapping(spark), day(9)).stale_days == []
    assert list_data_files(lake.gold_root) == files_before
    assert lake.gold_watermark.read() is None


def test_mapping_with_renamed_ticker_field_leaves_dimension_unchanged(
    spark, lake, tmp_path
):
    path = tmp_path / "mapping.json"
    path.write_text(make_mapping_json(A="Food").replace("broker_ticker", "code"))
    dimensions.refresh_assets(lake, mapping(spark))
    with pytest.raises(PySparkException, match="broker_ticker"):
        dimensions.refresh_assets(lake, read_mapping(spark, str(path)))
    assert values(lake.dim_asset.read(), "sector") == ["Tech"]


def test_rejected_uploads_are_reported_and_do_not_overwrite_dimension(spark, lake):
    documents = [
        make_mapping_json(A="Tech", B="Food"),
        make_mapping_json(A="Tech").replace("broker_ticker", "code"),
        make_mapping_json(A="Food", C="Food"),
        '{"assets": {}}',
        "not JSON",
    ]
    uploads = [
        (upload_id, at(upload_id), text) for upload_id, text in enumerate(documents, 1)
    ]
    holdings_df = snapshots(
        spark, snapshot("A", 1), snapshot("B", 1), snapshot("B", 1, account_id=2)
    )
    report_df = gate_mappings(
        lake, make_df(spark, schemas.MAPPING_UPLOAD_SCHEMA, uploads), holdings_df
    )
    assert values(report_df, *report_df.columns) == [
        (1, True, 2, 2, 2, 2, 0, 0, 0, 0),
        (2, False, 1, 1, 0, 0, 2, 0, 2, 2),
        (3, True, 2, 2, 2, 1, 1, 1, 1, 2),
        (4, False, 0, 0, 0, 0, 2, 0, 2, 1),
        (5, False, 0, 0, 0, 0, 2, 0, 2, 1),
    ]
    assert values(lake.dim_asset.read(), "ticker", "sector") == [
        ("A", "Food"),
        ("B", "Unknown"),
        ("C", "Food"),
    ]
