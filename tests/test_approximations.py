"""Validate approximate reports against exact counts, ranks and pairs."""

import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, date_add, expr, lit, sort_array

from foliolake.operators.similarity import assign_prefix_buckets
from foliolake.operators.sketches import holder_sketches, estimate_holders_by_period
from foliolake.plans import (
    gold,
    gold_sql,
    market,
    market_sql,
    monitoring,
    monitoring_sql,
    portfolio,
    portfolio_sql,
)
from foliolake.reports.overlap import find_similar_accounts
from foliolake.sources.inputs import Inputs
from tests.builders import day, snapshot, snapshots, values
from tests.compare import run_sql


@pytest.fixture(params=["messy_dir", "large_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_holder_estimates_are_within_five_percent(spark, folder):
    exact = run_sql(gold_sql.EXACT_HOLDERS, folder)
    actual = values(gold.approx_holders(spark, folder), *exact.column_names)
    for (*actual_fields, estimate), row in zip(actual, exact.to_pylist(), strict=True):
        *expected_fields, exact_holders = row.values()
        assert actual_fields == expected_fields
        assert estimate == pytest.approx(exact_holders, rel=0.05, abs=1)


def test_merged_sketches_count_distinct_accounts_at_high_cardinality(spark):
    df = spark.range(300_000).select(
        (col("id") % 100_000).alias("account_id"),
        lit("A").alias("ticker"),
        date_add(lit(day(4)), (col("id") % 7).cast("int")).alias("ingested_date"),
    )
    holders = dict(
        values(estimate_holders_by_period(holder_sketches(df)), "period", "holders")
    )
    assert holders == pytest.approx({"2024-03-04": 100_000, "all": 100_000}, rel=0.04)


def assert_ranks(report_df, exact, count_col, quantiles, tolerance):
    keys = exact.column_names[:-1]
    rows = report_df.orderBy(*keys).collect()
    for row, group in zip(rows, exact.to_pylist(), strict=True):
        sorted_values = np.sort(group["exact"])
        assert [row[key] for key in keys] == [group[key] for key in keys]
        assert row[count_col] == len(sorted_values)
        for name, p in quantiles.items():
            ranks = np.flatnonzero(sorted_values == row[name]) + 1
            assert (
                np.abs(ranks - p * len(sorted_values)).min()
                <= tolerance * len(sorted_values) + 1
            )


def test_profit_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    report_df = portfolio.approx_pnl_quantiles(spark, folder)
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    exact = run_sql(portfolio_sql.PROFIT_RATIOS, folder)
    assert_ranks(report_df, exact, "positions", quantiles, tolerance=0.01)


def test_latency_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    report_df = monitoring.approx_latency_quantiles(spark, folder)
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99, "max_seconds": 1}
    exact = run_sql(monitoring_sql.CALL_DURATIONS, folder)
    assert_ranks(report_df, exact, "calls", quantiles, tolerance=0.002)


def assert_high_recall(report_df, expected):
    actual = values(report_df, *report_df.columns)
    assert set(actual) <= expected
    assert len(set(actual)) == len(actual) >= 0.99 * len(expected) > 0


def test_similar_portfolios_have_no_false_positives_and_high_recall(spark, folder):
    pairs = run_sql(market_sql.ALL_SIMILAR_ACCOUNTS, folder).to_pylist()
    expected = {tuple(pair.values()) for pair in pairs}
    assert_high_recall(market.similar_portfolios(spark, folder), expected)


def test_recall_stays_high_with_many_similar_and_identical_portfolios(spark):
    rng = random.Random(5)
    holdings = {
        n: {"HOT", *rng.sample("ABCDEFGHIJKL", rng.randint(3, 9))} for n in range(80)
    }
    holdings |= dict.fromkeys(range(80, 120), {"HOT", *"ABCDE"})
    expected = {
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(holdings.items(), 2)
        if min(len(x), len(y)) >= 5 and 2 * len(x & y) >= len(x | y)
    }
    rows = [
        snapshot(ticker, 1, account_id=n)
        for n in holdings
        for ticker in [*holdings[n], "HOT", None]
    ]
    assert_high_recall(
        find_similar_accounts(snapshots(spark, *rows), per_block=4), expected
    )


def test_finds_all_pairs_exactly_at_similarity_threshold(spark):
    rows = [
        snapshot(f"{letter}{pair}", 1, account_id=2 * pair + side)
        for pair in range(2000)
        for side, letters in enumerate(["ABCDEF", "CDEFGH"])
        for letter in letters
    ]
    assert find_similar_accounts(snapshots(spark, *rows)).count() == 2000


@pytest.mark.parametrize(
    ("threshold", "min_tickers"), [(0.5, 5), (0.3, 1), (0.8, 2), (1, 1)]
)
def test_finds_all_similar_portfolios_at_any_threshold(spark, threshold, min_tickers):
    rng = random.Random(3)
    holdings = [
        set(rng.sample("ABCDEFGHIJKLMN", rng.randint(1, 12))) for _ in range(70)
    ]
    rows = [
        snapshot(ticker, 1, account_id=n)
        for n, tickers in enumerate(holdings)
        for ticker in tickers
    ]
    pairs_df = find_similar_accounts(snapshots(spark, *rows), threshold, min_tickers)
    assert values(pairs_df, "account_a", "account_b") == [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(holdings), 2)
        if min(len(x), len(y)) >= min_tickers and len(x & y) / len(x | y) >= threshold
    ]


def test_prefix_bucketing_prunes_most_pairwise_comparisons(spark, large_dir):
    by_account = Inputs(spark, large_dir).snapshots.groupBy("account_id")
    sets_df = by_account.agg(sort_array(collect_set("ticker")).alias("items"))
    sets_df = (
        sets_df.filter("size(items) >= 5")
        .groupBy("items")
        .agg(F.min("account_id").alias("id"))
    )
    pairs_per_bucket = expr(
        "count_if(as_smaller) * (count(*) - (count_if(as_smaller) + 1) / 2) AS n"
    )
    comparisons = sum(
        values(
            assign_prefix_buckets(sets_df, 0.5, 5)
            .groupBy("bucket")
            .agg(pairs_per_bucket),
            "n",
        )
    )
    assert comparisons < 0.015 * math.comb(sets_df.count(), 2)
