"""Position exit prediction using logistic regression on past sale rates and position features."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    expr,
    greatest,
    lit,
    log,
    log1p,
    try_divide,
    zeroifnull,
)

from foliolake.functions.columns import clip
from foliolake.functions.dates import utc_day
from foliolake.models.backtest import Backtest, expanding_window
from foliolake.operators.daily import (
    POSITION_KEY,
    aggregate_daily_positions,
    drop_null_tickers,
)
from foliolake.operators.distribution import skew_safe_join
from foliolake.operators.transitions import build_day_timeline, transitions
from foliolake.sources.scratch import materialize

# Smooth sale rates with a prior of one sale per this many position-days to stabilize short histories.
_PRIOR_DAYS = 200


def predict_exits(snapshots: DataFrame, horizon: int = 14) -> DataFrame:
    """Return the exit label and predicted exit probability for each position held at the cutoff.

    The cutoff is ``horizon`` days before the last snapshot date, and no later data leaks into the
    prediction. The model is trained on all earlier weeks whose labels were known by then.
    """
    holdings = materialize(
        drop_null_tickers(snapshots).select(*POSITION_KEY, "ingested_date").distinct()
    )
    backtest = Backtest.on_last_days(holdings, horizon)
    features = _build_features(snapshots, holdings, backtest)
    examples = materialize(
        _build_exit_labels(holdings, backtest).join(features, ["anchor", *POSITION_KEY])
    )
    train_df = examples.filter(~backtest.is_tested())
    test_df = examples.filter(backtest.is_tested())

    if train_df.select("exited").distinct().count() == 2:
        labelled_df = train_df.withColumn("label", col("exited").cast("double"))
        test_df = LogisticRegression(regParam=0.01).fit(labelled_df).transform(test_df)
        probability = vector_to_array("probability")[1]
    else:
        # Training requires both classes, so fall back to the account's sale rate.
        probability = 1 - F.pow(1 - col("account_rate"), horizon)
    return test_df.select(
        *POSITION_KEY, "exited", F.round(probability, 6).alias("exit_probability")
    )


def _build_exit_labels(holdings: DataFrame, backtest: Backtest) -> DataFrame:
    """Label positions held on an anchor as exited if absent on the account's last day in the horizon."""
    holding_periods = (
        backtest.as_outcomes(holdings)
        .groupBy("anchor", *POSITION_KEY)
        .agg(
            F.min("ingested_date").alias("first_day"),
            F.max("ingested_date").alias("last_day"),
        )
    )
    account_last_seen = holding_periods.groupBy("anchor", "account_id").agg(
        F.max("last_day").alias("last_seen")
    )
    return (
        skew_safe_join(holding_periods, account_last_seen, ["anchor", "account_id"])
        .filter("first_day = anchor AND last_seen > anchor")
        .select("anchor", *POSITION_KEY, expr("last_day < last_seen AS exited"))
    )


def _build_features(
    snapshots: DataFrame, holdings: DataFrame, backtest: Backtest
) -> DataFrame:
    """Build point-in-time features for each position and anchor."""
    history = holdings.filter(col("ingested_date") <= backtest.cutoff)
    daily_transitions = transitions(
        history, build_day_timeline(history).hint("merge"), "ingested_date", []
    )
    daily_transitions = backtest.as_past(
        daily_transitions.filter("held_before")
    ).select("anchor", *POSITION_KEY, "held_after")

    columns = [
        "quantity",
        "quantity_in_pies",
        "total_cost",
        "unrealized_profit_loss",
        "created_at",
    ]
    anchor_snapshots = snapshots.filter(backtest.is_anchor(col("ingested_date")))
    positions = aggregate_daily_positions(anchor_snapshots, columns).withColumnRenamed(
        "ingested_date", "anchor"
    )
    # Include anchor-day holdings so positions get rates even after a week with no transitions.
    anchor_holdings = history.filter(backtest.is_anchor(col("ingested_date")))
    daily_transitions = daily_transitions.unionByName(
        anchor_holdings.withColumnRenamed("ingested_date", "anchor"), True
    )
    for key, rate_column in (("account_id", "account_rate"), ("ticker", "ticker_rate")):
        weekly_counts = count_if(~col("held_after")), F.count("held_after")
        sales, days = (
            F.sum(count).over(expanding_window(key)) for count in weekly_counts
        )
        rates = daily_transitions.groupBy("anchor", key).agg(
            ((sales + 1) / (days + _PRIOR_DAYS)).alias(rate_column)
        )
        positions = skew_safe_join(positions, rates, ["anchor", key], "left")

    age_days = greatest(datediff("anchor", utc_day("created_at")), lit(0))
    feature_columns = [
        log("account_rate"),
        log("ticker_rate"),
        log1p(age_days),
        (col("quantity_in_pies") > 0).cast("double"),
        clip(try_divide("quantity_in_pies", "quantity"), 0.0, 1.0),
        clip(try_divide("unrealized_profit_loss", "total_cost"), -0.5, 0.5),
    ]
    features = array_to_vector(array(*map(zeroifnull, feature_columns)))
    return positions.select(
        "anchor", *POSITION_KEY, "account_rate", features.alias("features")
    )
