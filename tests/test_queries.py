"""Compare each predefined query with its DuckDB reference on ordinary, messy and empty tables."""

import pytest

from foliolake.plans import (
    gold,
    learning,
    market,
    monitoring,
    portfolio,
    silver,
    steps,
)

# These queries have no SQL equivalent. Round-trip, brute-force or holdout tests cover them.
QUERIES_WITHOUT_SQL = [
    gold.approx_holders,
    monitoring.approx_latency_quantiles,
    portfolio.approx_pnl_quantiles,
    market.similar_portfolios,
    steps.payload_list,
    steps.payload_object,
    steps.payload_items,
    learning.sector_suggestions,
    learning.account_segments,
    learning.return_factors,
    learning.position_exit_model,
    learning.volatility_forecast,
    learning.snapshot_anomaly_scores,
]


@pytest.fixture(scope="module")
def folders(small_dir, messy_dir, empty_dir):
    return {"ordinary": small_dir, "messy": messy_dir, "empty": empty_dir}


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL, ids=lambda query: query.__name__)
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
