"""Tests that streams match batch results despite out-of-order rows and replayed micro-batches."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, monotonically_increasing_id

from foliolake import schemas
from foliolake.jobs.dead_letters import replay_dead_letters
from foliolake.jobs.gold import restate_accounts
from foliolake.jobs.ingest import import_dead_letters
from foliolake.jobs.silver import add_files, load_silver
from foliolake.plans import streams, streams_sql
from foliolake.streaming import alarms, changes, loads, price_alerts, replay, valuation
from foliolake.streaming.runner import Runner, read_inbox
from tests.builders import (
    at,
    list_data_files,
    day,
    make_df,
    write_bronze_file,
    make_landed_file,
    mapping,
    make_position_line,
    snapshot,
    snapshots,
    values,
)
from tests.compare import assert_same_rows, run_sql

EXPECTED_SQL = {
    streams.stream_ingest: streams_sql.LANDED_COUNTS,
    streams.stream_bronze_to_silver: streams_sql.SILVER_WITH_LINEAGE,
    streams.stream_refresh: streams_sql.CONSECUTIVE_FACTS_FROM_FILES,
    streams.stream_error_alarm: streams_sql.ACCOUNT_ALARMS,
    streams.stream_failure_sessions: streams_sql.OUTAGES,
    streams.stream_portfolio_value: streams_sql.LATEST_ACCOUNT_VALUES,
    streams.stream_price_alerts: streams_sql.PRICE_ALERTS,
    streams.stream_summary_match: streams_sql.SUMMARY_MATCHES,
}


class RepeatingRunner(Runner):
    """Processes the second micro-batch twice, as Spark does after a crash just before commit."""

    def start(self, stream, batch_handler):
        def replay_second_batch(batch_df, number):
            for _ in range(2 if number == 1 else 1):
                batch_handler(batch_df, number)

        return super().start(stream, replay_second_batch)


@dataclass(frozen=True)
class CrashingRunner(Runner):
    """Fails once, after the first micro-batch is written but before it is committed."""

    handled: list[int] = field(default_factory=list)

    def start(self, stream, batch_handler):
        def crash_once(batch_df, number):
            batch_handler(batch_df, number)
            self.handled.append(number)
            if len(self.handled) == 1:
                raise OSError("power cut")

        return super().start(stream, crash_once)


def scattered(table, _):
    """Split rows into three batches, ignoring event time and spreading duplicates across them."""
    batched_df = table.withColumn("delivery", monotonically_increasing_id() % 3)
    return [batched_df.filter(col("delivery") == n).drop("delivery") for n in range(3)]


@pytest.fixture(scope="module")
def disordered_results(spark, messy_dir):
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        len(EXPECTED_SQL)
    ) as pool:
        patch.setattr(streams, "deliveries_by_day", scattered)
        patch.setattr(replay, "Runner", RepeatingRunner)
        return {query: pool.submit(query, spark, messy_dir) for query in EXPECTED_SQL}


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_stream_matches_batch_despite_reordering_and_replay(
    disordered_results, messy_dir, query
):
    assert_same_rows(
        disordered_results[query].result(), run_sql(EXPECTED_SQL[query], messy_dir)
    )


def test_stream_recovers_from_crash_without_duplicates(spark, lake, tmp_path):
    inbox = str(tmp_path / "inbox")
    runner = CrashingRunner(str(tmp_path / "checkpoint"))
    registry_df = make_df(
        spark, schemas.REGISTRY_SCHEMA, [("account", "object", "account/")]
    )
    make_df(
        spark, schemas.RESPONSE_SCHEMA, [(1, 1, 1, "account", at(1), "{}")]
    ).write.parquet(inbox)

    def run_stream():
        responses_df = read_inbox(spark, inbox, schemas.RESPONSE_SCHEMA)
        loads.start_ingest(lake, registry_df, responses_df, runner).awaitTermination()

    with pytest.raises(StreamingQueryException, match="power cut"):
        run_stream()
    run_stream()
    run_stream()
    assert runner.handled == [0, 0]
    assert values(lake.bronze.read("account/"), "file_id") == [1]


def test_late_plain_file_restates_only_its_day_and_next_day(spark, lake, tmp_path):
    def run_stream():
        files_df = lake.bronze.watch(lake.positions_prefix, "positions")
        runner = Runner(str(tmp_path / "checkpoint"))
        loads.start_refresh(lake, mapping(spark), files_df, runner).awaitTermination()

    for n in (1, 2, 3, 4):
        write_bronze_file(
            lake,
            f"positions/2024/03/0{n}/open.json",
            make_position_line("A", n * 10, at(n, 8)),
        )
    write_bronze_file(
        lake, "positions/unsorted/stray.json", make_position_line("STRAY")
    )
    run_stream()
    files_before = list_data_files(lake.facts.path)

    write_bronze_file(
        lake,
        "positions/ingested_date=2024-03-02/close.json",
        make_position_line("A", 25, at(2, 16)),
    )
    run_stream()
    assert values(lake.facts.read(), "open_price", "close_price", "price_change") == [
        (10, 10, None),
        (20, 25, 15),
        (30, 30, 5),
        (40, 40, 10),
    ]
    untouched_partitions = {
        file.parent.name for file in files_before & list_data_files(lake.facts.path)
    }
    assert untouched_partitions == {
        f"ingested_date={day(1)}",
        f"ingested_date={day(4)}",
    }
    assert load_silver(lake, day(4), start=day(1)).rows == 5


def test_partition_reload_preserves_streamed_rows(spark, lake):
    def make_files_df(root, account):
        path = f"{root}positions/2024/03/01/a.json"
        rows = [
            make_landed_file(account, path, make_position_line("A"), account_id=account)
        ]
        return make_df(spark, schemas.LANDED_FILE_SCHEMA, rows)

    replay.replay([make_files_df("", 1)], partial(loads.start_silver, lake))
    import_dead_letters(lake, make_files_df("dead-letters/", 2))
    replay_dead_letters(lake, day(1))
    assert values(lake.silver.read(), "account_id") == [1, 2]


def test_late_file_restates_only_its_account_without_rewriting_dim_asset(spark, lake):
    def process_files(today, *files):
        rows = [
            make_landed_file(
                n,
                "positions/2024/03/01/a.json",
                make_position_line("A", n),
                account_id=account_id,
            )
            for n, account_id in files
        ]
        changed = add_files(
            lake, make_df(spark, schemas.LANDED_FILE_SCHEMA, rows), today
        )
        restate_accounts(lake, mapping(spark), changed, today)

    process_files(day(1), (1, 1), (2, 2), (3, 3))
    dim_asset_files = list_data_files(lake.dim_asset.path)
    process_files(day(5), (9, 2))
    facts = values(lake.facts.read(), "account_id", "close_price", "loaded_on")
    assert facts == [(1, 1, day(1)), (2, 9, day(5)), (3, 3, day(1))]
    assert list_data_files(lake.dim_asset.path) == dim_asset_files


def price_row(account, number):
    return snapshot("A", number, 10 * number, account_id=account)


def failure_row(account, number):
    call = {"run_id": 10 * account + number, "dataset": "positions", "errors": 1}
    return call | {"account_id": account, "ts": at(1, number)}


def response_row(account, number):
    dataset, payload = [("account", '{"investedValue": 0}'), ("positions", "[]")][
        number - 1
    ]
    return 10 * account + number, account, account, dataset, at(1), payload


@pytest.mark.parametrize(
    ("start", "schema", "row"),
    [
        (price_alerts.start_price_alerts, schemas.SNAPSHOT_SCHEMA, price_row),
        (valuation.start_account_values, schemas.SNAPSHOT_SCHEMA, price_row),
        (alarms.start_outages, schemas.INGEST_LOG_SCHEMA, failure_row),
        (valuation.start_summary_matches, schemas.RESPONSE_SCHEMA, response_row),
    ],
)
def test_small_batch_has_bounded_write_amplification(
    lake, tmp_path, start, schema, row
):
    inbox = str(tmp_path / "inbox")
    runner = Runner(str(tmp_path / "checkpoint"))

    def run_and_count_written(rows):
        files_before = list_data_files(lake.gold_root)
        make_df(lake.spark, schema, rows).write.mode("append").parquet(inbox)
        start(lake, read_inbox(lake.spark, inbox, schema), runner).awaitTermination()
        return sum(
            pq.read_metadata(file).num_rows
            for file in list_data_files(lake.gold_root) - files_before
        )

    assert run_and_count_written([row(account, 1) for account in range(500)]) >= 500
    assert (
        20
        <= run_and_count_written([row(account, 2) for account in range(0, 500, 25)])
        <= 3 * 20
    )
    assert not (tmp_path / "checkpoint" / "state").exists()


def test_compaction_keeps_current_rows_without_restoring_deleted_rows(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(changes, "VERSIONS_BEFORE_COMPACTION", 3)
    schema = {"account_id": "bigint", "ticker": "string", "price": "double"}
    table = changes.ChangeTable(
        lake.account_table("prices", schema), ["account_id", "ticker"]
    )
    for change in [("A", 1), ("B", 2), ("A", None), ("B", 3), ("C", 4)]:
        table.upsert(make_df(spark, schema, [(1, *change)]), keep=col("price") > 0)
    assert values(table.read(), "ticker", "price") == [("B", 3), ("C", 4)]
    assert len(list_data_files(table.layout.path)) == 3


def test_late_price_retracts_alert_without_reading_older_partitions(spark, lake):
    def process_snapshots(*rows):
        price_alerts.update_price_alerts(lake, snapshots(spark, *rows))
        return values(
            price_alerts.get_alert_table(lake).read(), "previous_price", "price"
        )

    assert process_snapshots(snapshot("A", 1, 100), snapshot("A", 20, 110)) == [
        (100, 110)
    ]
    # Corrupt this partition so that any batch that reads it fails.
    for file in list_data_files(f"{lake.gold_root}/state/price_moves/day={day(1)}"):
        file.write_text("unreadable")
    assert process_snapshots(snapshot("A", 10, 105)) == []
    assert process_snapshots(snapshot("A", 10, 106)) == [(100, 106)]


def test_outage_session_gap_is_inclusive(spark):
    failures = [
        {"account_id": 1, "ts": at(1, hour), "errors": 2} for hour in (0, 18, 36.001)
    ]
    outages_df = alarms.outages(make_df(spark, schemas.INGEST_LOG_SCHEMA, failures))
    assert values(outages_df, "started_at", "failed_calls", "errors") == [
        (at(1), 2, 4),
        (at(1, 36.001), 1, 2),
    ]
