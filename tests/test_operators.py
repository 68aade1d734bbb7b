"""Compare distributed algorithms with brute force, using small limits to cover every code path."""

import random
from itertools import pairwise

import numpy as np
import pytest

from foliolake.concurrency import run_concurrently
from foliolake.operators import timeline
from foliolake.operators.components import with_connected_component
from foliolake.operators.quantiles import exact_quantiles
from foliolake.operators.smoothing import with_exponential_average
from foliolake.plans import gold, gold_sql, market_sql, monitoring, monitoring_sql
from foliolake.reports import overlap, risk
from foliolake.sources.inputs import Inputs
from tests.builders import at, make_df, values
from tests.compare import assert_same_rows, run_sql


def test_quantiles_are_exact_with_low_accuracy_sketch(spark):
    rng = np.random.default_rng(1)
    groups = {
        "smooth": rng.lognormal(size=5001),
        "mostly one value": np.concatenate([np.ones(3000), rng.normal(size=400)]),
        "two far halves": np.repeat([0.0, 1e9], 500),
        "just large enough": rng.normal(size=100),
        "single": np.array([-4.0]),
        None: rng.integers(0, 7, size=300).astype(float),
    }
    rows = [
        (name, value) for name, samples in groups.items() for value in [*samples, None]
    ]
    probabilities = {
        "high": 0.95,
        "least": 0.0,
        "median": 0.5,
        "close_by": 0.51,
        "most": 1.0,
    }
    df = make_df(spark, {"name": "string", "value": "double"}, rows).repartition(5)

    actual = exact_quantiles(
        df, ["name"], "value", probabilities, accuracy=100
    ).collect()
    assert len(actual) == len(groups)
    for name, observations, *quantiles in actual:
        assert observations == len(groups[name])
        expected = np.quantile(groups[name], list(probabilities.values()))
        assert quantiles == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize(
    "rows_per_piece", [7, 120, 1000], ids=["all cut", "some cut", "none cut"]
)
def test_neighbours_are_found_across_chunks_and_long_gaps(
    spark, monkeypatch, rows_per_piece
):
    monkeypatch.setattr(timeline, "ROWS_PER_PIECE", rows_per_piece)
    rng = random.Random(2)
    marker_hours = {key: sorted(rng.sample(range(300), 25)) for key in (1, 2)} | {3: []}
    events = [
        (key, hour, hour) for key, hours in marker_hours.items() for hour in hours
    ]
    events += [(key, hour, None) for key in marker_hours for hour in range(-5, 310, 3)]

    def to_ts(hour):
        return None if hour is None else at(1, hour)

    def find_neighbours(key, hour, marker):
        before = [
            other for other in marker_hours[key] if other <= hour and other != marker
        ]
        after = [other for other in marker_hours[key] if other > hour]
        remaining = len(marker_hours[key]) - len(before)
        return (
            to_ts(max(before, default=None)),
            to_ts(min(after, default=None)),
            remaining,
        )

    schema = {"id": "int", "key": "int", "time": "timestamp", "mark": "timestamp"}
    rows = [
        (n, key, to_ts(hour), to_ts(marker))
        for n, (key, hour, marker) in enumerate(events)
    ]
    result_df = timeline.with_neighbours(
        make_df(spark, schema, rows), ["key"], "time", "mark"
    )
    expected = [(n, *find_neighbours(*event)) for n, event in enumerate(events)]
    assert values(result_df, "id", "previous", "following", "remaining") == expected


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (gold.position_versions, gold_sql.POSITION_VERSIONS),
        (monitoring.alarm_episodes, monitoring_sql.INCIDENTS),
        (monitoring.staleness_at_failure, monitoring_sql.FAILURE_STALENESS),
    ],
    ids=["versions", "incidents", "staleness"],
)
def test_results_are_independent_of_chunk_boundaries(
    spark, messy_dir, monkeypatch, query, sql
):
    monkeypatch.setattr(timeline, "ROWS_PER_PIECE", 20)
    assert_same_rows(query(spark, messy_dir), run_sql(sql, messy_dir))


@pytest.mark.parametrize("weight", [0.1, 0.9])
def test_exponential_average_does_not_overflow_on_long_series(spark, weight):
    prices = np.random.default_rng(3).lognormal(size=8000).tolist()
    expected = prices[:1]
    for price in prices[1:]:
        expected.append(weight * price + (1 - weight) * expected[-1])

    schema = {"key": "int", "n": "int", "price": "double"}
    prices_df = make_df(
        spark, schema, [(1, n, price) for n, price in enumerate(prices)]
    )
    smoothed_df = with_exponential_average(
        prices_df, ["key"], "n", "price", weight, "ema"
    )
    assert [ema for _, ema in values(smoothed_df, "n", "ema")] == pytest.approx(
        expected, rel=1e-11
    )


def test_connected_components_handle_long_chains_stars_and_cycles(spark):
    chain = random.Random(4).sample(range(100), 100)
    star = [(199, node) for node in range(100, 199)]
    edges = [
        *pairwise(chain),
        *star,
        *star,
        (200, 201),
        (201, 202),
        (202, 200),
        (203, 203),
    ]
    nodes_df = make_df(spark, {"node": "int"}, [(node,) for node in range(205)])
    components_df = with_connected_component(
        nodes_df, "node", make_df(spark, {"a": "int", "b": "int"}, edges), "root"
    )
    expected = [
        (node, node // 100 * 100 if node < 203 else node) for node in range(205)
    ]
    assert values(components_df, "node", "root") == expected


@pytest.mark.parametrize(
    ("report", "limits", "sql"),
    [
        (
            risk.pairwise_correlations,
            {"per_block": 2},
            market_sql.PAIRWISE_CORRELATIONS,
        ),
        (risk.correlated_groups, {"per_block": 2}, market_sql.CORRELATED_GROUPS),
        (
            overlap.tickers_held_together,
            {"tickers_per_block": 3, "baskets_per_task": 4},
            market_sql.CO_HELD_PAIRS,
        ),
    ],
    ids=["correlations", "groups", "baskets"],
)
def test_results_are_independent_of_block_size(spark, messy_dir, report, limits, sql):
    expected = run_sql(sql, messy_dir)
    assert expected.num_rows
    assert_same_rows(report(Inputs(spark, messy_dir).snapshots, **limits), expected)


def test_run_concurrently_raises_after_other_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
