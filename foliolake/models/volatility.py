"""Daily volatility forecasts per ticker: the historical mean plus a ridge regression correction."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    expr,
    lit,
    sqrt,
    try_divide,
    when,
)

from foliolake.functions.aggregates import total
from foliolake.functions.columns import clip
from foliolake.models.backtest import Backtest, expanding_window
from foliolake.operators.prices import compute_ticker_returns
from foliolake.sources.scratch import materialize

MAX_ABS_RETURN = 0.1
MIN_PAST_RETURNS = 10
MIN_FUTURE_RETURNS = 5

_HALF_LIFE_DAYS = 14
# Regression features for the correction. The intercept term is scaled to match the other features.
_FEATURES = (
    "recent_move - past_move",
    "typical_move - past_move",
    "past_move",
    "0.01D",
)
# Shrinks the correction toward zero with the weight of two examples with a 1% absolute return.
_RIDGE_PENALTY = 2e-4


def forecast_moves(snapshots: DataFrame, horizon: int = 14) -> DataFrame:
    """Return each ticker's mean move up to the cutoff, and its actual and forecast mean after it.

    The cutoff is ``horizon`` days before the last snapshot date. A move is an absolute daily return,
    capped so that stock splits do not inflate volatility. The correction to the historical mean is
    fitted on all earlier weeks. It shrinks smoothly with fewer examples and is zero without any.
    """
    backtest = Backtest.on_last_days(snapshots, horizon)
    examples = materialize(build_training_examples(snapshots, backtest))
    weights = _fit(
        examples.filter(~backtest.is_tested() & col("actual_move").isNotNull())
    )
    correction = sum(
        expr(feature) * weight
        for feature, weight in zip(_FEATURES, weights, strict=True)
    )
    forecast = F.round(clip(col("past_move") + correction, 0.0, MAX_ABS_RETURN), 9)
    return examples.filter(backtest.is_tested()).select(
        "ticker", "past_move", "actual_move", forecast.alias("forecast_move")
    )


def build_training_examples(snapshots: DataFrame, backtest: Backtest) -> DataFrame:
    """Build point-in-time features and the future mean absolute return per ticker and anchor."""
    abs_return = col("move")
    returns = compute_ticker_returns(snapshots).withColumn(
        "move", clip(F.abs("daily_return"), 0.0, MAX_ABS_RETURN)
    )
    # Only relative weights matter, so decay measured from the cutoff is valid for every anchor.
    age_days = datediff(lit(backtest.cutoff), "ingested_date")
    weight = when(
        abs_return.isNotNull(), F.pow(lit(0.5), age_days / _HALF_LIFE_DAYS)
    ).alias("weight")
    past_returns = backtest.as_past(returns).select("ticker", "anchor", "move", weight)
    future_returns = backtest.as_outcomes(returns).filter("anchor < ingested_date")
    # Add the test anchor for every ticker, including those with no recent returns.
    test_anchors = returns.select("ticker", lit(backtest.cutoff).alias("anchor"))

    def cumulative_sum(value: Column) -> Column:
        return F.sum(value).over(expanding_window("ticker"))

    count = cumulative_sum(F.count("move"))
    mean = try_divide(cumulative_sum(F.sum("move")), count)
    ewma = try_divide(
        cumulative_sum(F.sum(col("weight") * abs_return)),
        cumulative_sum(F.sum("weight")),
    )
    return (
        past_returns.unionByName(
            future_returns.select("ticker", "anchor", abs_return.alias("later")), True
        )
        .unionByName(test_anchors, True)
        .groupBy("ticker", "anchor")
        .agg(
            count.alias("past_moves"),
            mean.alias("past_move"),
            coalesce(ewma, mean).alias("recent_move"),
            # The squared mean of square roots (a power mean) is less sensitive to outliers.
            F.pow(try_divide(cumulative_sum(F.sum(sqrt(abs_return))), count), 2).alias(
                "typical_move"
            ),
            when(F.count("later") >= MIN_FUTURE_RETURNS, avg("later")).alias(
                "actual_move"
            ),
        )
        .filter(col("past_moves") >= MIN_PAST_RETURNS)
    )


def _fit(examples: DataFrame) -> list[float]:
    """Fit ridge weights by solving the normal equations, built in one aggregation over all examples."""
    columns = [*_FEATURES, "actual_move - past_move"]
    products = (
        total(expr(feature) * expr(column))
        for feature in _FEATURES
        for column in columns
    )
    sums = np.reshape(examples.agg(*products).first(), (len(_FEATURES), -1))
    return np.linalg.solve(
        sums[:, :-1] + _RIDGE_PENALTY * np.eye(len(sums)), sums[:, -1]
    ).tolist()
