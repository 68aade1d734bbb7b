"""Tests for streaming exact deduplication."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length

from foliolake.llm import queries, queries_sql
from foliolake.llm.exact_dedup import Deduplicator, drop_exact_duplicates
from tests.builders import make_df, values
from tests.compare import assert_same_rows, run_sql
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    assert_columns_preserved,
    documents,
    with_clashing_columns,
)

GROUP = ("doc_id", "keep_id", "group_size", "kept")


@pytest.fixture
def deliver(spark, tmp_path):
    """Append an input file and process it with a new stream that resumes from persisted state."""

    def append_and_process(*rows, **options):
        input_dir = str(tmp_path / "in box")
        make_df(spark, TEXT_SCHEMA, rows).coalesce(1).write.mode("append").parquet(
            input_dir
        )
        return (
            Deduplicator(spark, input_dir, str(tmp_path / "state"), **options)
            .catch_up()
            .groups()
        )

    return append_and_process


def test_duplicate_groups_match_reference_sql(foreign_spark, small_dir, tmp_path):
    variants = [
        "a b",
        "a  b",
        "a\tb",
        "a \r\n\v\fb",
        " a b",
        "\na b",
        "a b ",
        "A b",
        "a\xa0b",
        "ab",
    ]
    edge_cases_pdf = documents(
        foreign_spark, (EDGE_CASE_TEXTS + variants) * 2
    ).toPandas()
    edge_cases_pdf.to_parquet(tmp_path / "documents.parquet")
    for data_dir in (small_dir, str(tmp_path)):
        expected = run_sql(queries_sql.EXACT_DUPLICATES_SQL, data_dir, ["documents"])
        assert_same_rows(queries.exact_duplicates(foreign_spark, data_dir), expected)


def test_state_persists_across_restarts_and_late_smaller_id_is_kept(
    spark, deliver, tmp_path
):
    original_conf = dict(spark.conf.getAll)
    deliver((5, "same"), (6, "other"))
    groups_df = deliver((2, "same"), (9, "same"), (7, "new"))
    assert values(groups_df, *GROUP, "first_id") == [
        (2, 2, 3, True, 5),
        (5, 2, 3, False, 5),
        (6, 6, 1, True, 6),
        (7, 7, 1, True, 7),
        (9, 2, 3, False, 5),
    ]
    assert list(Path(tmp_path, "state").rglob("*.sst"))
    assert spark.conf.getAll == original_conf


def test_hash_collisions_do_not_merge_distinct_texts(deliver):
    def weak_digest(text):
        return length(text).cast("string").cast("binary")

    deliver((1, "aa"), (2, "bb"), (3, "aa"), digest=weak_digest)
    groups_df = deliver((4, "bb"), (5, "cc"), (6, "aa"), digest=weak_digest)
    assert values(groups_df, "doc_id", "keep_id") == [
        (1, 1),
        (2, 2),
        (3, 1),
        (4, 2),
        (5, 5),
        (6, 1),
    ]


def test_batch_replay_after_crash_is_idempotent(deliver, monkeypatch):
    original_record = Deduplicator._record

    def record_then_fail(*args):
        original_record(*args)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Deduplicator, "_record", record_then_fail)
        deliver((1, "a"), (2, "a"))
    assert values(deliver((3, "a")), *GROUP) == [(n, 1, 3, n == 1) for n in (1, 2, 3)]


def test_removes_exact_duplicates_and_preserves_columns(spark):
    rows = [
        (None, "a"),
        (2, "a"),
        (2, "a"),
        (2, "b"),
        (None, "c"),
        (None, "c"),
        (4, None),
        (5, ""),
    ]
    input_df = with_clashing_columns(make_df(spark, TEXT_SCHEMA, rows))
    deduped_df = drop_exact_duplicates(input_df)
    assert values(deduped_df, "doc_id", "text") == [
        (None, "c"),
        (2, "a"),
        (2, "b"),
        (4, None),
    ]
    assert_columns_preserved(deduped_df, input_df)
    assert drop_exact_duplicates(input_df.limit(0)).isEmpty()


def test_parquet_table_is_streamed_in_place_but_filtered_view_is_not(spark, tmp_path):
    documents(spark, ["a", "a", "b"]).write.parquet(str(tmp_path / "table"))
    table_df = spark.read.parquet(str(tmp_path / "table"))
    deduped_df = drop_exact_duplicates(table_df)
    assert values(deduped_df, "doc_id") == [0, 2]
    assert set(deduped_df.inputFiles()) == set(table_df.inputFiles())
    assert values(drop_exact_duplicates(table_df.where("doc_id > 0")), "doc_id") == [
        1,
        2,
    ]
