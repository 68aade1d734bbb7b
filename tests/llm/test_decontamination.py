"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from foliolake.llm import queries, queries_sql
from foliolake.llm.decontamination import drop_contaminated, find_contamination, winnow
from foliolake.llm.tables import BENCHMARK_ITEM_SCHEMA
from foliolake.llm.words import Words
from tests.builders import make_arrow_table, make_df, values
from tests.compare import assert_same_rows, run_sql
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    assert_columns_preserved,
    documents,
    with_clashing_columns,
)

ITEM = "Which of the seven rivers crosses the old town from east to west?"


def assert_matches_sql(spark, data_dir):
    expected = run_sql(
        queries_sql.BENCHMARK_OVERLAP_SQL, data_dir, ["documents", "benchmark"]
    )
    assert set(expected["contaminated"].to_pylist()) == {True, False}
    assert_same_rows(queries.benchmark_overlap(spark, data_dir), expected)


@given(
    st.lists(st.text("ab ", max_size=60), min_size=1, max_size=4), st.integers(1, 10)
)
def test_each_window_is_in_one_run_fingerprinted_by_its_min_ngram_hash(
    texts, window_size
):
    words = Words.of(pa.array(texts))
    ngram_size = (window_size + 1) // 2
    runs = zip(*winnow(words, window_size), strict=True)
    actual = [
        (start, min_hash)
        for min_hash, first, last in runs
        for start in range(first, last + 1)
    ]
    ngram_hashes = words.grams(ngram_size)
    starts = (words.remaining() >= window_size).nonzero()[0]
    assert actual == [
        (start, ngram_hashes[start : start + window_size - ngram_size + 1].min())
        for start in starts
    ]


def test_winnowing_keeps_only_a_fraction_of_ngrams(passages):
    words = Words.of(pa.array(passages))
    assert len(winnow(words, 10)[0]) < 0.35 * len(words.hashes)


def test_corpus_overlap_matches_reference_sql(spark, small_dir):
    assert_matches_sql(spark, small_dir)


def test_repetitive_texts_and_short_items_match_reference_sql(foreign_spark, tmp_path):
    rng = random.Random(6)

    def random_text(count, vocab):
        words = rng.choices(vocab, k=count)
        return "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in words)

    small_vocab = ["a", "A", "b"]
    large_vocab = [*"abcdefÉé7", "x\xa0y", "😀"]
    items = [random_text(count, large_vocab) for count in (1, 2, 2, 3, 4)]
    items += [
        random_text(count, small_vocab) for count in (5, 7, 9, 10, 11, 14, 30)
    ] + [None, "", "?!", "b " * 12]
    texts = [
        random_text(rng.randint(0, 30), rng.choice([small_vocab, large_vocab]))
        for _ in range(300)
    ]
    tables = {
        "benchmark": (
            BENCHMARK_ITEM_SCHEMA,
            [*enumerate(items), (3, items[3]), (None, "c c")],
        ),
        "documents": (
            TEXT_SCHEMA,
            enumerate([*texts, *items, *EDGE_CASE_TEXTS[:-1], "b " * 500]),
        ),
    }
    for name, (schema, rows) in tables.items():
        table = make_arrow_table(
            schema, (dict(zip(schema, row, strict=True)) for row in rows)
        )
        pq.write_table(table, tmp_path / f"{name}.parquet")
    assert_matches_sql(foreign_spark, str(tmp_path))


def test_overlap_requires_ten_words_and_is_detected_at_end_of_long_text(spark):
    words = ITEM.split()
    texts = [
        " ".join(words[:9]),
        f"{ITEM.upper()} so {ITEM}",
        EDGE_CASE_TEXTS[-1] + " ".join(words[3:]),
    ]
    result_df = find_contamination(
        documents(spark, texts), make_df(spark, BENCHMARK_ITEM_SCHEMA, [(4, ITEM)])
    )
    assert [
        (row.spans, row.item_ids) for row in result_df.orderBy("doc_id").collect()
    ] == [
        ([], []),
        ([(0, 13), (14, 27)], [4]),
        ([(120_000, 120_010)], [4]),
    ]


def test_drops_only_contaminated_rows(spark):
    rows = [
        (1, ITEM),
        (1, "clean"),
        (None, ITEM),
        (None, "clean"),
        (2, None),
        (2, None),
        (3, ITEM),
    ]
    input_df = with_clashing_columns(make_df(spark, TEXT_SCHEMA, rows + rows[-1:]))
    benchmark_df = with_clashing_columns(
        make_df(spark, BENCHMARK_ITEM_SCHEMA, [(1, ITEM)])
    )
    clean_df = drop_contaminated(input_df, benchmark_df)
    assert values(clean_df, "doc_id", "text") == [
        (None, "clean"),
        (1, "clean"),
        (2, None),
        (2, None),
    ]
    assert_columns_preserved(clean_df, input_df)
    assert (
        drop_contaminated(input_df, benchmark_df.limit(0)).count() == input_df.count()
    )
    assert drop_contaminated(input_df.limit(0), benchmark_df).isEmpty()
