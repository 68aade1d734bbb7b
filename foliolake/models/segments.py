"""Investing styles: k-means over how each account's value is spread across sectors."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    lit,
    map_from_entries,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
    zeroifnull,
    zip_with,
)

from foliolake.concurrency import run_concurrently
from foliolake.operators.assets import classify
from foliolake.operators.daily import get_closing_positions
from foliolake.operators.distribution import skew_safe_join
from foliolake.operators.tiles import block_count
from foliolake.sources.scratch import materialize

_ACCOUNTS_PER_TASK = 20_000


def segment_accounts(
    snapshots: DataFrame, mapping: DataFrame, segments: int = 6, restarts: int = 4
) -> DataFrame:
    """Each account's segment and its distance to the mean of that segment.

    K-means can settle in a poor optimum, so the best of several seeded starts is taken.
    """
    accounts = materialize(_build_sector_vectors(snapshots, mapping))
    if accounts.isEmpty():
        return accounts.selectExpr(
            "account_id", "positions", "0 AS segment", "0D AS distance"
        )

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=segments, seed=seed, maxIter=100, predictionCol="segment").fit(
            accounts
        )

    models = run_concurrently(
        accounts.sparkSession, *(partial(fit, seed) for seed in range(restarts))
    )
    best = min(models, key=lambda model: round(model.summary.trainingCost, 6))
    assigned = best.transform(accounts)
    centres = assigned.groupBy("segment").agg(
        Summarizer.mean(col("features")).alias("centre")
    )
    gaps = zip_with(
        vector_to_array("features"), vector_to_array("centre"), lambda a, b: a - b
    )
    distance = sqrt(aggregate(gaps, lit(0.0), lambda squares, gap: squares + gap * gap))
    return skew_safe_join(assigned, centres, ["segment"]).select(
        "account_id", "positions", "segment", distance.alias("distance")
    )


def _build_sector_vectors(snapshots: DataFrame, mapping: DataFrame) -> DataFrame:
    """Each account's shares of its latest positive values by sector, as ``features``.

    The data alone decides each row's task and place in it, and shares are rounded, so a seed draws
    the same accounts on any cluster.
    """
    holdings = get_closing_positions(snapshots, ["current_value"]).filter(
        "current_value > 0"
    )
    by_sector = materialize(
        classify(holdings, mapping, "sector")
        .groupBy("account_id", "sector")
        .agg(count("*").alias("positions"), F.sum("current_value").alias("value"))
    )
    # All sectors come from one mapping document, so their list is smaller than that one row.
    sectors, accounts = by_sector.agg(
        sort_array(collect_set("sector")), count_distinct("account_id")
    ).first()
    shares = transform(
        lit(sectors).cast("array<string>"),
        lambda name: F.round(
            zeroifnull(try_element_at("values", name)) / col("total"), 12
        ),
    )
    return (
        by_sector.repartition(block_count(accounts, _ACCOUNTS_PER_TASK), "account_id")
        .groupBy("account_id")
        .agg(
            F.sum("positions").alias("positions"),
            F.sum("value").alias("total"),
            map_from_entries(collect_list(struct("sector", "value"))).alias("values"),
        )
        .select("account_id", "positions", array_to_vector(shares).alias("features"))
        .sortWithinPartitions("account_id")
    )
