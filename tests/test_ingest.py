"""Tests for ingestion and dead letters. All payloads, including corrupt ones, are synthetic."""

import json
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from foliolake import schemas
from foliolake.jobs.dead_letters import replay_dead_letters, restore_dead_letters
from foliolake.jobs.ingest import (
    BronzeWriteError,
    import_dead_letters,
    import_files,
    ingest,
)
from foliolake.jobs.silver import load_silver
from foliolake.jobs.workflow import ingest_and_refresh
from foliolake.operators.payloads import summarize_shape_validation
from foliolake.plans import steps
from foliolake.sources.bronze import Bronze
from foliolake.sources.tables import PartitionedTable
from tests.builders import (
    at,
    list_data_files,
    day,
    make_df,
    make_landed_file,
    mapping,
    make_position_line,
    values,
)

SHAPES = {
    "positions": "list",
    "account": "object",
    "dividends": "items",
    "undeclared": None,
}
PREVIEWS = {
    "list": steps.payload_list,
    "object": steps.payload_object,
    "items": steps.payload_items,
}


@pytest.fixture
def registry(spark):
    return make_df(
        spark,
        schemas.REGISTRY_SCHEMA,
        [(name, SHAPES[name], f"{name}/") for name in SHAPES],
    )


@pytest.fixture
def responses(spark):
    two_positions = f"[{make_position_line('A')}, {make_position_line('B')}]"
    rows = [
        (1, 1, 7, "positions", at(1, 8), two_positions),
        (1, 1, 7, "positions", at(1, 8), two_positions),
        (2, 2, 7, "positions", at(2, 8), f"[{make_position_line('C')}]"),
        (3, 2, 7, "account", at(2, 8), '{"cash": 1}'),
        (4, 3, 7, "account", at(2, 9), "<html>"),
        (5, 3, 7, "orders", at(2, 9), "[{}]"),
    ]
    return make_df(spark, schemas.RESPONSE_SCHEMA, rows)


def get_landed_ids(zone, prefix="positions/"):
    return values(zone.read(prefix), "file_id")


def test_shape_validation_distinguishes_invalid_from_empty_payloads(spark, registry):
    cases = [
        ("positions", '[{"a": 1}, {"a": 2}]', "ok", 2),
        ("account", '[{"a": 1}, {"a": 2}]', "ok", 2),
        ("dividends", "[]", "ok", 0),
        ("account", '{"a": 1}', "ok", 1),
        ("dividends", '{"items": [{"a": 1}]}', "ok", 1),
        ("dividends", '{"a": 1}', "ok", 0),
        ("dividends", '{"items": null}', "wrong_shape", None),
        ("positions", '{"a": 1}', "wrong_shape", None),
        ("undeclared", '{"a": 1}', "wrong_shape", None),
        ("account", "null", "wrong_shape", None),
        ("positions", "[{}, 1]", "bad_record", None),
        ("positions", "[] oops", "invalid_json", None),
        ("positions", None, "invalid_json", None),
        ("Positions", "[]", "unregistered", None),
    ]
    rows = [
        (n, 1, 1, dataset, at(1), payload)
        for n, (dataset, payload, *_) in enumerate(cases)
    ]
    result_df = summarize_shape_validation(
        make_df(spark, schemas.RESPONSE_SCHEMA, rows), registry
    )
    expected = [(n, *case[2:]) for n, case in enumerate(cases)]
    assert values(result_df, "response_id", "verdict", "records") == expected


def build_expected_records(data_dir, shape_filter=None):
    """Parse expected bronze records with Python's json, keyed by response ID and record number."""
    registry = pq.read_table(f"{data_dir}/endpoint_registry.parquet").to_pylist()
    shapes = {row["dataset"]: row["response_shape"] or "list" for row in registry}
    expected = {}
    for response in pq.read_table(f"{data_dir}/api_responses.parquet").to_pylist():
        shape = shapes.get(response["dataset"])
        fetch_ts = response["fetched_at"]
        if shape and shape_filter in (None, shape):
            metadata = {
                "ingested_timestamp": str(fetch_ts),
                "ingested_date": str(fetch_ts.date()),
            }
            for record_no, record in enumerate(
                parse_accepted_records(response["payload"], shape), 1
            ):
                expected[response["response_id"], record_no] = record | metadata
    return expected


def parse_accepted_records(payload, shape):
    try:
        body = json.loads(payload or "")
    except ValueError:
        return []
    if isinstance(body, dict):
        body = {"object": [body], "items": body.get("items", [])}.get(shape)
    return (
        body
        if isinstance(body, list) and all(isinstance(r, dict) for r in body)
        else []
    )


def parse_landed_lines(df):
    lines = values(df, "response_id", "record_no", "line")
    parsed = {
        (response_id, record_no): json.loads(line)
        for response_id, record_no, line in lines
    }
    assert len(parsed) == len(lines)
    return parsed


@pytest.mark.parametrize("shape", PREVIEWS)
def test_previews_match_expected_bronze_records(spark, messy_dir, shape):
    assert parse_landed_lines(
        PREVIEWS[shape](spark, messy_dir)
    ) == build_expected_records(messy_dir, shape)


def test_ingest_preserves_extreme_numbers_as_valid_json(spark, lake, registry):
    payload = '{"id": 9007199254740993, "exact": 0.10000000000000000001, "huge": 1e999}'
    ingest(
        lake,
        make_df(spark, schemas.RESPONSE_SCHEMA, [(1, 1, 1, "account", at(1), payload)]),
        registry,
    )
    (line,) = values(lake.bronze.read("account/"), "line")
    record = json.loads(line, parse_float=str, parse_constant=pytest.fail)
    assert (record["id"], record["exact"]) == (
        9007199254740993,
        "0.10000000000000000001",
    )
    assert '"huge":1e999' in line


def test_ingest_reports_dataset_counts_and_stores_rejected_responses(
    lake, responses, registry
):
    report = ingest(lake, responses, registry)
    assert (report.responses, report.rejected, report.records) == (5, 2, 4)
    counts = {
        name: (d.responses, d.rejected, d.records)
        for name, d in report.datasets.items()
    }
    assert counts == {"account": (2, 1, 1), "positions": (2, 0, 3)}
    assert values(lake.rejected_responses.read(), "reason", "payload") == [
        ("invalid_json", "<html>"),
        ("unregistered", "[{}]"),
    ]


def test_ingest_deduplicates_retried_and_redelivered_responses(
    lake, responses, registry
):
    for _ in range(2):
        ingest(lake, responses.filter("response_id = 1"), registry, batch="first")
    assert ingest(lake, responses, registry).responses == 4
    assert get_landed_ids(lake.bronze) == [1, 1, 2]
    assert values(lake.receipts.read(), "response_id") == [1, 2, 3, 4, 5]


def test_batch_name_cannot_be_reused_for_different_responses(lake, responses, registry):
    ingest(lake, responses.filter("response_id = 2"), registry, batch="daily")
    other_df = responses.filter("response_id = 2").withColumn(
        "response_id", lit(6).cast("bigint")
    )
    with pytest.raises(ValueError, match="daily"):
        ingest(lake, other_df, registry, batch="daily")
    assert get_landed_ids(lake.bronze) == [2]

    ingest(lake, responses.union(other_df), registry, batch="daily")
    assert get_landed_ids(lake.bronze) == [1, 1, 2, 6]


def test_import_files_appends_only_new_files(spark, lake):
    for file_ids in ([5], [5, 9], [-3, 7, 9], [-3, 5, 7, 9]):
        files = [
            make_landed_file(n, "positions/2024/03/01/a.json", make_position_line("A"))
            for n in file_ids
        ]
        import_files(lake, make_df(spark, schemas.LANDED_FILE_SCHEMA, files))
    load_silver(lake, day(1))
    assert (
        get_landed_ids(lake.bronze)
        == values(lake.silver.read(), "file_id")
        == [-3, 5, 7, 9]
    )


def test_rerun_recovers_from_crash_before_writing_receipts(
    lake, responses, registry, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(
            PartitionedTable, "insert_missing", Mock(side_effect=OSError("power cut"))
        )
        ingest(lake, responses, registry)
    assert get_landed_ids(lake.bronze) == [1, 1, 2]

    ingest(lake, responses.repartition(3), registry)
    assert get_landed_ids(lake.bronze) == [1, 1, 2]
    assert lake.receipts.read().count() == 5


def test_workflow_rejects_mismatched_positions_prefix(lake, responses, registry):
    lake = replace(lake, positions_prefix="elsewhere/")
    with pytest.raises(ValueError, match="elsewhere/"):
        ingest_and_refresh(lake, responses, registry, mapping(lake.spark), day(2))


def test_failed_write_is_dead_lettered_reported_and_replayed_once(
    lake, responses, registry
):
    blocking_file = Path(lake.bronze.folder("positions/"))
    blocking_file.parent.mkdir(parents=True)
    blocking_file.touch()
    with pytest.raises(BronzeWriteError) as exc_info:
        ingest(lake, responses, registry, batch="run")
    assert exc_info.value.report.datasets["positions"].error
    assert get_landed_ids(lake.bronze.dead_letters) == [1, 1, 2]
    assert get_landed_ids(lake.bronze, "account/") == [3]

    blocking_file.unlink()
    replay_dead_letters(lake, day(2))
    ingest(lake, responses, registry, batch="run")
    assert get_landed_ids(lake.bronze) == [1, 1, 2]
    assert values(lake.silver.read(), "ticker", "ingested_timestamp") == [
        ("A", at(1, 8)),
        ("B", at(1, 8)),
        ("C", at(2, 8)),
    ]


def test_partial_commit_dead_letters_only_unwritten_records(
    lake, responses, registry, monkeypatch
):
    original_append = Bronze.append

    def fail_after_first_day(zone, lines, prefix, batch):
        if zone == lake.bronze and prefix == "positions/":
            original_append(
                zone, lines.filter(lines.ingested_date == day(1)), prefix, batch
            )
            raise PySparkException("connection lost")
        original_append(zone, lines, prefix, batch)

    monkeypatch.setattr(Bronze, "append", fail_after_first_day)
    with pytest.raises(BronzeWriteError):
        ingest(lake, responses, registry)
    assert (get_landed_ids(lake.bronze), get_landed_ids(lake.bronze.dead_letters)) == (
        [1, 1],
        [2],
    )


@pytest.fixture
def lake_with_dead_letters(spark, lake):
    rows = [
        make_landed_file(1, "positions/2024/03/01/a.json", make_position_line("KEPT")),
        make_landed_file(
            2, "dead-letters/positions/2024/03/01/a.json", make_position_line("COPY")
        ),
        make_landed_file(
            3, "dead-letters/positions/2024/03/02/b.json", make_position_line("OLD")
        ),
        make_landed_file(
            4,
            "dead-letters/positions/2024/03/02/b.json",
            make_position_line("NEW"),
            "{cut",
        ),
    ]
    files_df = make_df(spark, schemas.LANDED_FILE_SCHEMA, rows)
    import_files(lake, files_df, ["positions"])
    import_dead_letters(lake, files_df, ["positions"])
    load_silver(lake, today=day(1))
    return lake


def test_replay_reloads_only_partitions_with_restored_files(lake_with_dead_letters):
    lake = lake_with_dead_letters
    files_before = list_data_files(lake.silver.path)
    result_df = replay_dead_letters(lake, day(3))
    assert values(result_df, "file_id", "status", "records", "day_rows") == [
        (2, "present", 1, 1),
        (3, "superseded", 1, 1),
        (4, "restored", 1, 1),
    ]
    files_after = list_data_files(lake.silver.path)
    assert files_before < files_after

    assert values(replay_dead_letters(lake, day(3)), "status") == ["present"] * 3
    assert list_data_files(lake.silver.path) == files_after
    assert lake.silver_watermark.read() == day(0)


def test_replay_resumes_after_interruption_before_silver_load(lake_with_dead_letters):
    lake = lake_with_dead_letters
    restore_dead_letters(lake.bronze, "positions/")
    replay_dead_letters(lake, day(3))
    assert values(lake.silver.read(), "ticker") == ["KEPT", "NEW"]
