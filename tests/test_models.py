"""Validate models against NumPy references or holdout data, and check for target leakage."""

from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from foliolake import schemas
from foliolake.days import get_date_range
from foliolake.models.anomalies import score_snapshots
from foliolake.models.backtest import Backtest
from foliolake.models.exits import predict_exits
from foliolake.models.sectors import suggest_sectors
from foliolake.models.volatility import forecast_moves, build_training_examples
from foliolake.plans import learning
from foliolake.plans.portfolio_sql import RANKED_HOLDINGS
from foliolake.plans.shared_sql import RETURNS
from foliolake.sources.inputs import Inputs
from tests.builders import (
    at,
    day,
    make_df,
    mapping,
    make_mapping_json,
    snapshot,
    snapshots,
    values,
)
from tests.compare import assert_same_rows, run_sql


@pytest.mark.parametrize("tables", ["messy_dir", "small_dir"])
def test_return_factors_match_numpy_svd(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    returns = run_sql(f"FROM {RETURNS}", data_dir).to_pandas()
    returns = returns.pivot(index="ingested_date", columns="ticker", values="change")
    returns = returns.loc[:, returns.count() >= 20].clip(-0.1, 0.1)
    _, singular_values, components = np.linalg.svd((returns - returns.mean()).fillna(0))

    actual = learning.return_factors(spark, data_dir).toArrow().to_pandas()
    assert len(actual) == 3 * len(returns.columns)
    for factor, rows in actual.set_index("ticker").groupby("factor"):
        component = components[factor - 1]
        component = component * np.sign(component[np.abs(component).argmax()])
        explained_variance_ratio = (
            singular_values[factor - 1] ** 2 / (singular_values**2).sum()
        )
        assert rows.loading[returns.columns].to_numpy() == pytest.approx(
            component, abs=1e-9
        )
        assert rows.explained_share.to_numpy() == pytest.approx(
            explained_variance_ratio
        )


def compute_sector_vectors(data_dir):
    holdings = run_sql(
        f"FROM ({RANKED_HOLDINGS}) WHERE current_value > 0", data_dir
    ).to_pandas()
    totals = holdings.pivot_table(
        "current_value", "account_id", "sector", "sum", fill_value=0
    )
    return totals.div(totals.sum(axis=1), axis=0)


def compute_squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def compute_reference_k_means_cost(points, seed):
    centroids = np.random.default_rng(seed).choice(points, 6, replace=False)
    for _ in range(100):
        labels = compute_squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [points[labels == n].mean(axis=0) for n in np.unique(labels)]
        )
    return compute_squared_distances(points, centroids).min(axis=1).sum()


def test_segment_cost_is_close_to_best_reference_k_means_run(spark, large_dir):
    vectors = compute_sector_vectors(large_dir)
    actual = learning.account_segments(spark, large_dir).toArrow().to_pandas()
    actual = actual.set_index("account_id").sort_index()
    assert list(actual.index) == list(vectors.index)
    assert set(actual.segment) == set(range(6))

    points = vectors.to_numpy()
    centroids = vectors.groupby(actual.segment).mean().to_numpy()
    sq_dists = compute_squared_distances(points, centroids)
    assigned_sq_dists = sq_dists[np.arange(len(points)), actual.segment]
    assert actual.distance.to_numpy() == pytest.approx(
        np.sqrt(assigned_sq_dists), abs=1e-9
    )
    assert (assigned_sq_dists == sq_dists.min(axis=1)).mean() >= 0.98
    assert assigned_sq_dists.sum() <= 1.1 * min(
        compute_reference_k_means_cost(points, seed) for seed in range(10)
    )


def test_segments_on_messy_data_are_deterministic_across_sessions(
    spark, foreign_spark, messy_dir
):
    segments = learning.account_segments(spark, messy_dir).toArrow()
    assert sorted(segments["account_id"].to_pylist()) == list(
        compute_sector_vectors(messy_dir).index
    )
    assert_same_rows(learning.account_segments(foreign_spark, messy_dir), segments)


def test_sector_suggestions_outperform_majority_class_baseline(spark, large_dir):
    rows = learning.sector_suggestions(spark, large_dir).collect()
    labels = {row.mapped_sector for row in rows} - {None}
    assert all(
        row.suggested_sector in labels and 0 <= row.confidence <= 1 for row in rows
    )

    eval_rows = [
        row for row in rows if row.mapped_sector is not None and row.days >= 30
    ]
    correct_count = sum(row.suggested_sector == row.mapped_sector for row in eval_rows)
    majority_class_count = max(Counter(row.mapped_sector for row in eval_rows).values())
    assert len(eval_rows) >= 100
    assert correct_count - majority_class_count >= 0.3 * len(eval_rows)


def test_ticker_label_does_not_leak_into_its_sector_suggestion(spark, messy_dir):
    def get_suggestion(label):
        mapping_df = mapping(
            spark, make_mapping_json(AAA="Tech", BBB="Food", CCC="Food", DDD=label)
        )
        result_df = suggest_sectors(Inputs(spark, messy_dir).snapshots, mapping_df)
        return values(
            result_df.where("ticker = 'DDD'"), "suggested_sector", "confidence"
        )

    assert get_suggestion("Tech") == get_suggestion("Its very own")


def test_sector_suggestion_is_null_without_other_labelled_tickers(spark):
    result_df = suggest_sectors(
        snapshots(spark, snapshot("A", 1), snapshot("B", 1)), mapping(spark)
    )
    suggestions = values(result_df, "ticker", "suggested_sector", "confidence")
    assert suggestions == [("A", None, None), ("B", "Tech", 1)]


def test_exit_model_meets_auc_and_calibration_thresholds_on_holdout(spark, large_dir):
    predictions = learning.position_exit_model(spark, large_dir).toArrow().to_pandas()
    exited_scores = predictions.exit_probability[predictions.exited].to_numpy()
    held_scores = predictions.exit_probability[~predictions.exited].to_numpy()
    assert min(len(exited_scores), len(held_scores)) >= 200
    assert (exited_scores[:, None] > held_scores).mean() >= 0.6
    assert 0.5 <= predictions.exit_probability.mean() / predictions.exited.mean() <= 2


def test_volatility_forecast_outperforms_constant_baseline_on_holdout(spark, large_dir):
    forecasts = learning.volatility_forecast(spark, large_dir).toArrow().to_pandas()
    mae = (forecasts.forecast_move - forecasts.actual_move).abs().mean()
    assert forecasts.actual_move.count() >= 300
    assert (forecasts.forecast_move >= 0).all()
    assert (
        mae <= 0.85 * (forecasts.past_move.mean() - forecasts.actual_move).abs().mean()
    )


@pytest.mark.parametrize(
    ("model", "outcome", "tables"),
    [
        (predict_exits, "exited", "messy_dir"),
        (forecast_moves, "actual_move", "messy_dir"),
        (forecast_moves, "actual_move", "large_dir"),
    ],
)
def test_predictions_have_no_lookahead_bias(request, spark, model, outcome, tables):
    history_df = Inputs(spark, request.getfixturevalue(tables)).snapshots
    is_past = col("ingested_date") <= get_date_range(history_df).end - timedelta(
        days=14
    )
    perturbed_df = history_df.withColumn(
        "ticker", when(is_past, col("ticker")).otherwise("ELSE")
    )
    expected = model(history_df).drop(outcome).toArrow()
    assert expected.num_rows and not expected.column(-1).null_count
    assert_same_rows(model(perturbed_df).drop(outcome), expected)


def test_backtest_trains_on_full_history_without_row_explosion(spark):
    history_df = snapshots(
        spark, *(snapshot("A", n, 100 + n % 3) for n in range(1, 211))
    )
    backtest = Backtest.on_last_days(history_df, 14)
    assert backtest.as_past(history_df).count() == 210 - 14
    assert backtest.as_outcomes(history_df).count() <= 3 * 210

    examples = values(
        build_training_examples(history_df, backtest), "anchor", "past_moves"
    )
    weekdays = [n for n in range(2, 211) if day(n).weekday() < 5]
    anchors = [*range(21, 183, 7), 196]
    assert examples == [
        (day(n), sum(day_num <= n for day_num in weekdays)) for n in anchors
    ]


def test_exit_model_learns_from_exits_in_earliest_weeks(spark):
    def make_holding(ticker, day_num, quantity_in_pies):
        return snapshot(ticker, day_num, quantity=1, quantity_in_pies=quantity_in_pies)

    rows = [make_holding("KEPT", day_num, 0) for day_num in range(1, 211)]
    rows += [make_holding(f"BRIEF{day_num}", day_num, 1) for day_num in range(1, 100)]
    rows += [make_holding("NEW_IN_PIE", 196, 1), make_holding("NEW_DIRECT", 196, 0)]
    exit_probs = dict(
        values(predict_exits(snapshots(spark, *rows)), "ticker", "exit_probability")
    )
    assert exit_probs["NEW_IN_PIE"] > 2 * exit_probs["NEW_DIRECT"]


def test_volatility_model_fits_small_training_set(spark):
    # Volatility increases steadily, so the historical mean always underestimates it.
    history_df = snapshots(
        spark, *(snapshot("A", n, 1000 + n * (n % 2)) for n in range(1, 71))
    )
    ((past_move, forecast),) = values(
        forecast_moves(history_df), "past_move", "forecast_move"
    )
    assert forecast > 1.2 * past_move


def test_anomalies_are_scored_against_per_account_baselines(spark):
    def make_holdings(account, day_num):
        is_volatile = account == 0 or (account, day_num) == (1, 60)
        value = 1000 if is_volatile and day_num % 2 == 0 else 100
        price = None if (account, day_num) == (2, 55) else 1
        columns = {"account_id": account, "quantity": 1, "current_value": value}
        return [snapshot(ticker, day_num, price, **columns) for ticker in "ABC"]

    def make_log_entry(account, day_num):
        record_count = 9 if (account, day_num) == (3, 50) else 3
        run = {
            "run_id": 100 * account + day_num,
            "account_id": account,
            "dataset": "positions",
        }
        return run | {
            "ts": at(day_num, 7.99),
            "records": record_count,
            "fetch_seconds": 0.5,
        }

    runs = [(account, day_num) for account in range(20) for day_num in range(1, 61)]
    rows = [row for run in runs if run != (4, 52) for row in make_holdings(*run)]
    rows.append(snapshot("UNTIMED", 60, hour=None))
    log_df = make_df(
        spark,
        schemas.INGEST_LOG_SCHEMA,
        [make_log_entry(*run) for run in [*runs, *runs, (5, 61)]],
    )
    scores = score_snapshots(snapshots(spark, *rows), log_df).collect()

    flagged = {(s.account_id, s.top_signal) for s in scores if s.is_anomaly}
    faults = {(1, "untimed"), (4, "lost")}
    assert flagged == {
        (1, "value_change"),
        (2, "hole_share"),
        (3, "unlogged_share"),
        *faults,
    }
    assert len(scores) == 20 * 14 + 1


def test_anomaly_scores_are_finite_on_messy_data(spark, messy_dir):
    scores = values(learning.snapshot_anomaly_scores(spark, messy_dir), "score")
    assert scores and np.isfinite(scores).all()
