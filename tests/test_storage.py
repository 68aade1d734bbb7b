"""Tests for tables, bronze storage, watermarks, the catalog and the shared scratch directory."""

import gzip
import json
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import isnotnull, raise_error

from foliolake import schemas
from foliolake.days import DayRange
from foliolake.jobs.ingest import import_files
from foliolake.sources import catalog
from foliolake.sources.scratch import make_scratch_path, get_shared_folder
from foliolake.sources.watermark import UnreadableWatermarkError
from tests.builders import (
    at,
    list_data_files,
    day,
    make_df,
    write_bronze_file,
    make_landed_file,
    values,
)

NOTE_SCHEMA = {"id": "bigint", "text": "string", "ingested_date": "date"}


@pytest.fixture
def notes(spark):
    return lambda *rows: make_df(
        spark, NOTE_SCHEMA, [(id_, text, day(n)) for id_, text, n in rows]
    )


@pytest.fixture
def table(lake, notes):
    table = lake.daily_table("notes", NOTE_SCHEMA, ["id"])
    table.overwrite(notes((1, "a", 1), (2, "b", 2), (3, "c", 2)))
    return table


def test_missing_table_reads_as_empty(lake):
    for df in (lake.facts.read(), lake.facts.read({day(1)})):
        assert dict(df.dtypes) == schemas.STORED_FACT_SCHEMA
        assert df.isEmpty()


def test_overwrite_replaces_only_partitions_in_input(table, notes):
    untouched_files = list_data_files(f"{table.path}/ingested_date={day(1)}")
    table.overwrite(notes((9, "z", 2)))
    assert values(table.read(), "text") == ["a", "z"]
    assert untouched_files < list_data_files(table.path)


def test_failed_overwrite_leaves_table_unchanged(table):
    failing_df = table.read().withColumn("text", raise_error("text").cast("string"))
    with pytest.raises((Py4JJavaError, PySparkException)):
        table.overwrite(failing_df)
    assert values(table.read(), "text") == ["a", "b", "c"]


def test_date_range_read_prunes_partitions(table):
    df = table.read(DayRange(day(2), day(9)))
    assert values(df, "id") == [2, 3]
    assert all(str(day(2)) in path for path in df.inputFiles())


def test_insert_missing_adds_each_key_once(table, notes):
    for _ in range(2):
        extent = table.insert_missing(notes((3, "x", 2), (4, "d", 3)), ["id"])
        assert values(table.read_within(extent), "text") == ["c", "d"]
    assert values(table.read(), "text") == ["a", "b", "c", "d"]


def test_merge_upserts_and_deletes_including_last_row_in_partition(table, notes):
    changes_df = notes((1, None, 1), (2, "B", 2), (4, "d", 3), (5, None, 4))
    for _ in range(2):
        table.merge(changes_df, ["id"], keep=isnotnull("text"))
        assert values(table.read(), "id", "text") == [(2, "B"), (3, "c"), (4, "d")]


def test_compaction_merges_files_and_preserves_rows(table, notes):
    table.append(notes((2, "b", 2)))
    table.compact({day(2)})
    assert len(list_data_files(table.path)) == 2
    assert values(table.read(), "id") == [1, 2, 2, 3]


def test_event_table_partitions_by_hidden_column(spark, lake):
    schema = {"account_id": "bigint", "ts": "timestamp"}
    events = lake.event_table("events", schema, "ts")
    events.append(make_df(spark, schema, [(1, at(1, 23.9)), (2, at(2))]))
    assert set(events.partitions()) == {day(1), day(2)}
    assert events.read().columns == list(schema)
    assert values(events.read({day(2)}), "account_id") == [2]


def test_bronze_reads_plain_and_packed_files_in_both_partition_layouts(spark, lake):
    lake = replace(lake, plain_account_id=7)
    write_bronze_file(lake, "positions/2024/03/01/a.json", "one\r", "", "three")
    write_bronze_file(lake, "positions/ingested_date=2024-03-02/b.json", "plain")
    landed_file = make_landed_file(5, "positions/2024/03/02/c.json", 'say "é"\r')
    for _ in range(2):
        import_files(lake, make_df(spark, schemas.LANDED_FILE_SCHEMA, [landed_file]))
    for ignored in (
        "2024/02/30/x.json",
        "2024/03/01/old/x.json",
        "2024/03/01/_SUCCESS",
        "x.json",
    ):
        write_bronze_file(lake, f"positions/{ignored}", "stray")
    write_bronze_file(lake, "positions/2024/03/09/a.json", "out of range")

    lines_df = lake.bronze.read("positions/", DayRange(day(-5), day(5)))
    assert values(
        lines_df, "ingested_date", "account_id", "file_path", "line_no", "line"
    ) == [
        (day(1), 7, "positions/2024/03/01/a.json", 1, "one\r"),
        (day(1), 7, "positions/2024/03/01/a.json", 2, ""),
        (day(1), 7, "positions/2024/03/01/a.json", 3, "three"),
        (day(2), 1, "positions/2024/03/02/c.json", 1, 'say "é"\r'),
        (day(2), 7, "positions/ingested_date=2024-03-02/b.json", 1, "plain"),
    ]


def test_packed_bronze_is_valid_jsonl_and_round_trips_every_line(spark, lake):
    # Synthetic data: unusually formatted records, and lines that are not JSON objects.
    records = [
        '{"z": 1e400,\t"a": "é\\t"}',
        " \t{ } \r",
        "{}",
        '{"_origin": {"line": "x"}}',
    ]
    lines = [*records, "", " \r", '{"cut": ', "[1]", '{"_origin":\tjunk', "a\rb"]
    file = make_landed_file(5, 'positions/2024/03/02/{"_origin":\t.json', *lines)
    import_files(lake, make_df(spark, schemas.LANDED_FILE_SCHEMA, [file]))
    actual = values(
        lake.bronze.read("positions/"), "line_no", "line", "file_path", "landed_at"
    )
    assert actual == [
        (line_no, line, *file[2:4]) for line_no, line in enumerate(lines, 1)
    ]

    (packed_file,) = list_data_files(lake.bronze.folder("positions/"))
    json_lines = gzip.decompress(packed_file.read_bytes()).decode().split("\n")[:-1]
    assert [json.loads(line).get("a") for line in json_lines] == ["é\t"] + [None] * (
        len(lines) - 1
    )
    assert json_lines[0].endswith(records[0][1:])


def test_bronze_rejects_path_traversal_in_prefix(lake):
    with pytest.raises(ValueError, match="out of bronze"):
        lake.bronze.folder("../gold/")


def test_watermark_is_none_until_written(lake):
    assert lake.gold_watermark.read() is None
    for day_number in (1, 2):
        lake.gold_watermark.write(day(day_number))
    assert lake.gold_watermark.read() == day(2)
    assert lake.silver_watermark.read() is None


# The corrupt file contents are synthetic.
@pytest.mark.parametrize("text", ["", "{", "[]", '{"last_processed_date": "soon"}'])
def test_corrupt_watermark_raises_instead_of_reading_as_unset(lake, text):
    path = Path(lake.silver_watermark.path)
    path.parent.mkdir(parents=True)
    path.write_text(text)
    with pytest.raises(UnreadableWatermarkError):
        lake.silver_watermark.read()


def test_registered_table_reflects_new_and_overwritten_partitions(lake, table, notes):
    catalog.create_database(lake.spark, lake.database, lake.gold_root)
    catalog.register(table, lake.database, "notes")
    assert values(lake.by_name("notes"), "text") == ["a", "b", "c"]

    table.overwrite(notes((2, "B", 2), (4, "d", 3)))
    for _ in range(2):
        catalog.register(table, lake.database, "notes", {day(2), day(3)})
    assert values(lake.by_name("notes"), "text") == ["B", "a", "d"]

    with pytest.raises(catalog.CatalogConflictError):
        catalog.register(lake.facts, lake.database, "notes")


def test_quote_identifier_rejects_sql_injection():
    with pytest.raises(ValueError, match="catalog name"):
        catalog.quote_identifier("db", "x` y")


def test_scratch_path_uses_session_checkpoint_dir():
    assert make_scratch_path(make_fake_cluster_session("hdfs:///shared")).startswith(
        "hdfs:///shared/"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_cluster_session(None))


def make_fake_cluster_session(checkpoint_dir):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: checkpoint_dir)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )
