"""Tests for BagMinHash and near-duplicate clustering."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from foliolake.llm import near_dedup, queries
from foliolake.llm.bagminhash import Bags, compute_signatures
from foliolake.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from foliolake.llm.tables import Corpus
from tests.builders import make_df, values
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    assert_columns_preserved,
    documents,
    replace_random_words,
    generate_text,
    with_clashing_columns,
)


def bag(text):
    words = (text or "").lower().split()
    return Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def cluster_by_brute_force(texts):
    bags, labels = list(map(bag, texts)), list(range(len(texts)))
    sizes = [shingles.total() for shingles in bags]
    for a, b in combinations(range(len(texts)), 2):
        is_candidate = (
            labels[a] != labels[b] and 4 * sizes[a] <= 5 * sizes[b] <= 7 * sizes[a]
        )
        if is_candidate and 9 * (bags[a] & bags[b]).total() >= 4 * (
            sizes[a] + sizes[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, label, labels.count(label), doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def collect_clusters(groups_df):
    return values(groups_df, "doc_id", "class_id", "group_size", "kept")


@given(
    st.lists(st.tuples(*[st.none() | st.text("aAb  ", max_size=50)] * 2), min_size=1)
)
def test_bag_sizes_and_overlaps_match_multiset_reference(pairs):
    left, right = (
        Bags.of(pa.array(side, pa.string()), 5) for side in zip(*pairs, strict=True)
    )
    assert left.sizes().tolist() == [bag(a).total() for a, _ in pairs]
    assert left.overlaps(right).tolist() == [
        (bag(a) & bag(b)).total() for a, b in pairs
    ]
    hamming_distances = np.bitwise_count(
        (left.parities(2) ^ right.parities(2)).view(np.uint64)
    ).sum(axis=1)
    assert (
        hamming_distances <= left.sizes() + right.sizes() - 2 * left.overlaps(right)
    ).all()


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1], [3]),
        ([5, 1], [7, 0]),
        ([1000, 1], [600, 90]),
        ([1] * 900, [1, 2, 0] * 300),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard_similarity(one, other):
    texts = [
        "".join(f"w{n} " * count for n, count in enumerate(counts))
        for counts in (one, other)
    ]
    left, right = compute_signatures(Bags.of(pa.array(texts), 1), 8192)
    expected = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    assert np.mean(left == right) == pytest.approx(expected, abs=0.02)


def test_signature_is_independent_of_other_texts_in_batch(passages):
    texts = [*passages, "short", None, "again and " * 99]
    unbatched = [
        compute_signatures(Bags.of(pa.array([text], pa.string()), 5), 64)[0]
        for text in texts
    ]
    assert np.array_equal(
        compute_signatures(Bags.of(pa.array(texts), 5), 64), unbatched
    )


def test_corpus_clusters_match_brute_force(spark, small_dir):
    texts = [
        text for _, text in values(Corpus(spark, small_dir).documents, "doc_id", "text")
    ]
    assert collect_clusters(
        queries.near_duplicates(spark, small_dir)
    ) == cluster_by_brute_force(texts)


def test_large_clusters_chains_and_shared_passages_match_brute_force_with_few_comparisons(
    foreign_spark, passages, monkeypatch
):
    rng = random.Random(7)
    texts = [
        replace_random_words(rng, passages[0], rng.randint(1, 4)) for _ in range(250)
    ]
    texts += [
        f"{passages[1]} {generate_text(rng, rng.randint(8, 60))}" for _ in range(200)
    ]
    texts += [f"{passages[2]} " * repeats for repeats in (2, 4, 5, 9)] + [
        passages[3]
    ] * 50
    for _ in range(12):
        texts.append(replace_random_words(rng, texts[-1], 2))
    rng.shuffle(texts)

    original_verify = near_dedup._verified
    pair_counts = []

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_verified", count_and_verify)
    monkeypatch.setattr(near_dedup, "_PIECE_MEMBERS", 8)
    groups_df = near_duplicate_groups(documents(foreign_spark, texts))
    assert collect_clusters(groups_df) == cluster_by_brute_force(texts)
    assert len(pair_counts) == 2 and sum(pair_counts) < 10 * len(texts)


def test_similarity_threshold_is_inclusive_and_edge_cases_match_brute_force(
    spark, passages
):
    words = passages[0].split()
    texts = [" ".join(words[:count]) for count in (104, 84, 67)]
    texts += [
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1].upper() + "end",
        "?!",
        "Two words",
        "two  WORDS",
    ]
    actual = collect_clusters(near_duplicate_groups(documents(spark, texts)))
    assert actual == cluster_by_brute_force(texts)
    assert [class_id for _, class_id, *_ in actual[:6]] == [0, 0, 2, 3, 3, 3]


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark, passages):
    a, b, c, d = passages[:4]
    rows = [
        (None, a),
        (5, f"{a} x"),
        (5, f"{a} x"),
        (5, b),
        (None, c),
        (None, c),
        (8, d),
        (9, d),
    ]
    input_df = with_clashing_columns(make_df(spark, TEXT_SCHEMA, rows))
    deduped_df = drop_near_duplicates(input_df)
    assert set(values(deduped_df, "doc_id", "text")) == {
        (5, f"{a} x"),
        (5, b),
        (None, c),
        (8, d),
    }
    assert deduped_df.count() == 4
    assert_columns_preserved(deduped_df, input_df)
    assert drop_near_duplicates(input_df.limit(0)).isEmpty()
