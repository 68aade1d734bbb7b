"""Sector classification from ticker returns and names.

The model is naive Bayes: a ticker's standardized daily return is Gaussian around its sector's mean
for that day, and the words in its name are drawn from its sector's word distribution. All parameters
are sums and counts, so subtracting a ticker's contribution gives exactly the model trained without
its mapping entry. This yields leave-one-out scores for every labelled ticker in one training pass.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    explode,
    expr,
    inline,
    log,
    log1p,
    lower,
    split,
    sqrt,
    try_divide,
    when,
)

from foliolake.functions.columns import clip
from foliolake.operators.assets import get_mapped_assets
from foliolake.operators.daily import drop_null_tickers
from foliolake.operators.distribution import skew_safe_join
from foliolake.operators.prices import compute_ticker_returns
from foliolake.sources.scratch import materialize

# Larger returns are clipped because they come from stock splits or bad prices more often than news.
_MAX_ABS_RETURN = 0.1
# Additive smoothing: the number of names a word must occur in before it outweighs the sector priors.
_WORD_SMOOTHING = 5.0


def suggest_sectors(snapshots: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return each held ticker's mapped sector, and its predicted sector with that probability.

    Predictions propose a sector for unmapped tickers, and a confident mismatch flags a suspect
    mapping entry. The prediction and probability are null only if no other ticker is labelled.
    """
    labels = get_mapped_assets(mapping).select(
        "ticker", col("sector").alias("mapped_sector")
    )
    ticker_days = (
        drop_null_tickers(snapshots).select("ticker", "ingested_date").distinct()
    )
    tickers = ticker_days.groupBy("ticker").agg(count("*").alias("days"))
    tickers = materialize(tickers.join(labels, "ticker", "left"))
    labels = tickers.drop("days")

    priors = _sector_priors(labels)
    sector_scores = (
        priors.select("ticker", "sector", log("prior").alias("score"), "prior")
        .unionByName(
            _return_log_likelihoods(snapshots, labels), allowMissingColumns=True
        )
        .unionByName(
            _name_log_likelihoods(snapshots, labels, priors), allowMissingColumns=True
        )
        .groupBy("ticker", "sector")
        .agg(F.round(F.sum("score"), 9).alias("score"), F.max("prior").alias("prior"))
        .filter("prior IS NOT NULL")
    )
    odds = exp(col("score") - F.max("score").over(Window.partitionBy("ticker")))
    predictions = (
        sector_scores.withColumn("odds", odds)
        .groupBy("ticker")
        .agg(
            F.min(when(col("odds") == 1, col("sector"))).alias("suggested_sector"),
            F.round(1 / F.sum("odds"), 6).alias("confidence"),
        )
    )
    return tickers.join(predictions, "ticker", "left")


def _is_mapped_sector() -> Column:
    return col("sector").eqNullSafe(col("mapped_sector")).cast("int")


def _sector_priors(labels: DataFrame) -> DataFrame:
    """Compute leave-one-out priors per ticker: each sector's share of the other labelled tickers."""
    sector_counts = (
        labels.filter("mapped_sector IS NOT NULL").groupBy("mapped_sector").count()
    )
    # Safe to collect: all sectors come from one mapping document, which already fits in one row.
    sectors = sector_counts.agg(
        expr("collect_list(struct(mapped_sector AS sector, count AS size))")
    )
    labelled_count = expr("aggregate(sectors.size, 0L, (sum, size) -> sum + size)")
    other_labelled_count = labelled_count - col("mapped_sector").isNotNull().cast("int")
    return (
        labels.withColumn("sectors", sectors.scalar())
        .withColumn("others", other_labelled_count)
        .select("ticker", "mapped_sector", "others", inline("sectors"))
        .withColumn("prior", try_divide(col("size") - _is_mapped_sector(), "others"))
        .filter("prior > 0")
        .select("ticker", "sector", "prior")
    )


def _return_log_likelihoods(snapshots: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute per-sector log-likelihood terms for each ticker's market-adjusted daily returns."""
    clipped_return = clip("daily_return", -_MAX_ABS_RETURN, _MAX_ABS_RETURN)
    rms_return = sqrt(
        avg(clipped_return * clipped_return).over(Window.partitionBy("ticker"))
    )
    scaled_returns = materialize(
        compute_ticker_returns(snapshots)
        .select(
            "ticker",
            "ingested_date",
            try_divide(clipped_return, rms_return).alias("move"),
        )
        .filter("move IS NOT NULL")
        .join(labels, "ticker")
    )
    day_window = Window.partitionBy("ingested_date")
    daily_sector_stats = (
        scaled_returns.groupBy("ingested_date", col("mapped_sector").alias("sector"))
        .agg(F.sum("move").alias("sum"), count("*").alias("size"))
        .withColumn(
            "market", F.sum("sum").over(day_window) / F.sum("size").over(day_window)
        )
        .filter("sector IS NOT NULL")
    )
    in_sector = _is_mapped_sector()
    market_return = col("market")
    peer_count = col("size") - in_sector
    # Add one pseudo-observation at the market return to avoid overfitting small sectors.
    expected_excess = (
        col("sum") - in_sector * col("move") - peer_count * market_return
    ) / (peer_count + 1)
    score = expected_excess * (col("move") - market_return - expected_excess / 2)
    return skew_safe_join(scaled_returns, daily_sector_stats, ["ingested_date"]).select(
        "ticker", "sector", score.alias("score")
    )


def _name_log_likelihoods(
    snapshots: DataFrame, labels: DataFrame, priors: DataFrame
) -> DataFrame:
    """Compute log-likelihood terms for each word in a ticker's names, per sector it occurs in."""
    words = (
        drop_null_tickers(snapshots)
        .select("ticker", "name")
        .distinct()
        .withColumn("word", explode(split(lower("name"), r"[^\p{L}\p{N}]+")))
        .filter("word != ''")
        .select("ticker", "word")
        .distinct()
        .join(labels, "ticker")
    )
    word_counts = words.groupBy("word", col("mapped_sector").alias("sector")).count()
    score = log1p(
        (col("count") - _is_mapped_sector()) / (_WORD_SMOOTHING * col("prior"))
    )
    return (
        skew_safe_join(words, word_counts, ["word"])
        .join(priors, ["ticker", "sector"])
        .select("ticker", "sector", score.alias("score"))
    )
