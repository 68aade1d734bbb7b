"""End-to-end CLI tests, from ingesting files on disk to querying tables by name in SQL."""

import json
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from foliolake.cli import main
from foliolake.days import ONE_DAY
from foliolake.plans import gold_sql, monitoring_sql
from tests.builders import (
    day,
    write_bronze_file,
    make_mapping_json,
    make_position_line,
    values,
)
from tests.compare import assert_same_rows, run_sql


@pytest.fixture
def run(lake, capsys):
    def run_command(*args):
        lake_args = [
            "--lake",
            Path(lake.bronze_root).parent,
            "--database",
            lake.database,
        ]
        main([str(arg) for arg in [*args, *lake_args]])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def mapping_file(tmp_path):
    path = tmp_path / "mapping.json"
    path.write_text(make_mapping_json(A="Tech").replace("broker_ticker", "code"))
    return "--mapping", path, "--ticker-field", "code"


def test_builds_queryable_star_schema_from_raw_files(lake, run, mapping_file):
    write_bronze_file(lake, "positions/2024/03/01/a.json", make_position_line("A", 10))
    write_bronze_file(lake, "positions/2024/03/02/a.json", make_position_line("A", 15))
    report = json.loads(
        run("refresh", *mapping_file, "--start", day(1), "--today", day(2))
    )
    assert (report["silver"]["rows"], report["gold"]["unmapped_tickers"]) == (2, 0)

    query = """
        SELECT concat_ws(' ', sector, day_name, daily_return_pct) FROM fact_positions
        JOIN dim_asset USING (ticker) JOIN dim_date USING (date_id)"""
    assert "Tech Saturday 0.5" in run("sql", query)
    assert "2024" not in run("audit")

    write_bronze_file(lake, "positions/2024/03/02/late.json", make_position_line("B"))
    run("silver", "--today", day(2))
    assert str(day(2)) in run("audit")
    run("repair", *mapping_file)
    assert values(lake.facts.read(), "ticker") == ["A", "A", "B"]


def test_stream_compact_and_derive_run_on_raw_files(lake, run, tmp_path):
    for name, hour in (("a", 8), ("b", 9)):
        line = make_position_line(name, stamp=f"2024-03-02 0{hour}:00:00")
        write_bronze_file(lake, f"positions/2024/03/02/{name}.json", line)
        run("stream", "silver", "--checkpoint", tmp_path / "checkpoint")
    run("compact", "--since", day(1))
    assert len(lake.silver.read().inputFiles()) == 1

    run("derive", "current-positions", "--today", day(2))
    assert values(lake.current_positions.read(), "ticker") == ["b"]


def test_import_handles_dead_letters_and_invalid_partition_paths(lake, run, messy_dir):
    run("import-files", "--files", f"{messy_dir}/bronze_files.parquet")
    assert "no_folder_day" in values(lake.quarantine.read(), "reason")
    for prefix in ("account/", "positions/"):
        assert not lake.silver.exists()
        assert "restored" in run(
            "replay-dead-letters", "--prefix", prefix, "--show", 100
        )
    assert lake.silver.exists()


def test_backfills_and_catches_up_accounts_from_history(
    lake, run, mapping_file, small_dir
):
    run("import-history", "--snapshots", f"{small_dir}/position_snapshots.parquet")
    run(
        "backfill-accounts",
        *mapping_file,
        "--requests",
        f"{small_dir}/backfill_requests.parquet",
    )
    expected = run_sql(gold_sql.BACKFILL_FACTS, small_dir)
    assert_same_rows(lake.facts.read().select(*expected.column_names), expected)

    today = max(lake.silver.partitions())
    run("catch-up", *mapping_file, "--today", today)
    assert set(values(lake.account_watermarks.read(), "last_processed_date")) == {
        today - ONE_DAY
    }

    run("position-versions")
    assert_same_rows(
        lake.position_versions.read(), run_sql(gold_sql.POSITION_VERSIONS, small_dir)
    )


def test_job_reports_missing_required_option(run):
    with pytest.raises(SystemExit, match="--mapping"):
        run("gold")


@pytest.mark.usefixtures("spark")
def test_lists_queries_and_writes_full_results(small_dir, tmp_path, capsys):
    main(["list"])
    assert "run_summary" in capsys.readouterr().out
    main(
        ["query", "run_summary", "--data", small_dir, "--output", str(tmp_path / "out")]
    )
    assert_same_rows(
        pq.read_table(tmp_path / "out"), run_sql(monitoring_sql.RUN_TOTALS, small_dir)
    )
