"""Tests for Arrow batch slicing, word hashing and key-based filtering."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from foliolake.llm import selection
from foliolake.llm.batches import with_arrow_columns
from foliolake.llm.words import Words
from tests.builders import make_df, values
from tests.llm.texts import documents


@given(
    st.lists(st.none() | st.text("aAbé \n\0", max_size=40), min_size=1),
    st.integers(0, 3),
)
def test_ngram_hashes_match_iff_ngrams_are_equal(texts, offset):
    texts = [None, "x y", ""][:offset] + texts
    words = Words.of(pa.array(texts, pa.string())[offset:])
    expected = [(text or "").encode().lower().split() for text in texts[offset:]]
    assert words.counts.tolist() == list(map(len, expected))

    for size in (1, 3):
        ngrams = [
            tuple(tokens[i : i + size])
            for tokens in expected
            for i in range(len(tokens))
        ]
        pairs = set(zip(ngrams, words.grams(size).tolist(), strict=True))
        assert (
            len(pairs)
            == len(set(ngrams))
            == len({ngram_hash for _, ngram_hash in pairs})
        )


def test_arrow_slices_limit_size_without_splitting_values(spark):
    def get_lengths(texts):
        return [[len(text) for text in texts.to_pylist()], [len(texts)] * len(texts)]

    df = documents(spark, ["x" * 100] * 50 + ["y" * 5000]).withColumn(
        "LENGTH", lit("old")
    )
    added_schema = {"length": "int", "slice": "int"}
    result_df = with_arrow_columns(
        df.coalesce(1), "text", get_lengths, added_schema, slice_bytes=1000
    )
    assert result_df.columns == ["doc_id", "length", "slice"]
    assert values(result_df, "length") == [100] * 50 + [5000]
    assert 1 < max(values(result_df, "slice")) <= 10


@pytest.mark.parametrize("filter_words", [1, selection.FILTER_WORDS])
def test_selection_is_exact_with_saturated_bloom_filter(
    foreign_spark, monkeypatch, filter_words
):
    monkeypatch.setattr(selection, "FILTER_WORDS", filter_words)
    ids = [None, 3, *range(900)]
    lookup_ids = [None, 3, *range(0, 2000, 3)]
    df, keys_df = (
        make_df(foreign_spark, {"word": "bigint"}, zip(id_list))
        for id_list in (ids, lookup_ids)
    )
    join_keys = [col("word")]
    assert values(selection.matching(df, keys_df, join_keys), "word") == [
        None,
        0,
        3,
        *range(3, 900, 3),
    ]
    assert values(selection.null_safe_anti_join(df, keys_df, join_keys), "word") == [
        n for n in range(900) if n % 3
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63, 4000)
    bloom_filter = selection.build_bloom_filter(
        make_df(spark, {"hash": "bigint"}, zip(hashes[:1000].tolist()))
    )
    matches = selection.might_contain(bloom_filter, hashes.view(np.uint64))
    assert matches[:1000].all() and matches[1000:].sum() < 5
