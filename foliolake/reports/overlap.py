"""Portfolio overlap reports: ticker co-occurrence and account similarity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    greatest,
    least,
    size,
    sort_array,
)

from foliolake.operators.daily import get_last_day_snapshots, drop_null_tickers
from foliolake.operators.distribution import broadcast_if_small, skew_safe_join
from foliolake.operators.kernels import count_co_holders
from foliolake.operators.similarity import self_join_buckets, find_similar_sets
from foliolake.operators.tiles import (
    TILE_KEY,
    block_count,
    hash_to_block,
    apply_per_tile,
    tile_count,
    replicate_to_tiles,
)
from foliolake.sources.scratch import materialize


def tickers_held_together(
    snapshots: DataFrame,
    min_holders: int = 2,
    tickers_per_block: int = 512,
    baskets_per_task: int = 20_000,
) -> DataFrame:
    """Return ticker pairs in the latest holdings of at least ``min_holders`` accounts, with lift.

    Co-occurrence counts are the product of the account-by-ticker matrix with its transpose,
    computed in tiles of two ticker blocks. Baskets are never exploded into pairs, so even very
    large ones are counted in full. Skewed tiles with too many baskets, such as those containing a
    ticker that every account holds, are salted into shards.
    """
    holdings = materialize(
        get_last_day_snapshots(snapshots).select("account_id", "ticker").distinct()
    )
    holders = holdings.groupBy("ticker").count().filter(col("count") >= min_holders)
    num_accounts, num_tickers = holdings.agg(
        count_distinct("account_id"), count_distinct("ticker")
    ).first()
    num_blocks = block_count(num_tickers, tickers_per_block)

    baskets = (
        skew_safe_join(holdings, holders, ["ticker"], "left_semi")
        .groupBy("account_id", hash_to_block("ticker", num_blocks).alias("block"))
        .agg(collect_list("ticker").alias("tickers"))
        .withColumn(
            "own_blocks", expr("collect_list(block) OVER (PARTITION BY account_id)")
        )
    )
    tiled = replicate_to_tiles(materialize(baskets), col("own_blocks")).drop(
        "own_blocks"
    )
    shards = tiled.groupBy(*TILE_KEY).agg(
        ceil(count("*") / baskets_per_task).alias("shards")
    )
    salted = skew_safe_join(tiled, broadcast_if_small(shards), TILE_KEY)
    partial_counts = apply_per_tile(
        salted.withColumn("shard", hash_to_block("account_id", col("shards"))),
        [*TILE_KEY, "shard"],
        block_count(num_accounts, baskets_per_task) * tile_count(num_blocks),
        lambda tile: count_co_holders(tile, min_holders),
        "one string, other string, both bigint",
    )
    pairs = (
        partial_counts.groupBy(
            least("one", "other").alias("ticker_a"),
            greatest("one", "other").alias("ticker_b"),
        )
        .agg(F.sum("both").alias("holders_both"))
        .filter(col("holders_both") >= min_holders)
    )
    for side in ("a", "b"):
        pairs = skew_safe_join(
            pairs, holders.toDF(f"ticker_{side}", f"holders_{side}"), [f"ticker_{side}"]
        )
    expected = col("holders_a").cast("double") * col("holders_b")
    return pairs.withColumn(
        "lift", col("holders_both").cast("double") * num_accounts / expected
    )


def find_similar_accounts(
    snapshots: DataFrame,
    threshold: float = 0.5,
    min_tickers: int = 5,
    per_block: int = 1024,
) -> DataFrame:
    """Find account pairs whose ticker sets have a Jaccard similarity of at least ``threshold``.

    An account's set contains every ticker it has ever held. Identical sets are deduplicated before
    the search. There are no false negatives, and the similarities are exact.
    """
    portfolios = materialize(
        drop_null_tickers(snapshots)
        .select("account_id", "ticker")
        .distinct()
        .groupBy("account_id")
        .agg(sort_array(collect_list("ticker")).alias("items"))
        .filter(size("items") >= min_tickers)
    )
    sets = materialize(portfolios.groupBy("items").agg(F.min("account_id").alias("id")))
    set_accounts = materialize(
        skew_safe_join(portfolios, sets, ["items"]).select("id", "account_id")
    )

    similar_pairs = find_similar_sets(sets, threshold, min_tickers, per_block)
    for side, account_col in (("a", "one"), ("b", "other")):
        similar_pairs = similar_pairs.join(set_accounts.toDF(side, account_col), side)

    same_set_pairs = self_join_buckets(
        set_accounts.toDF("bucket", "id"), expr("a.id < b.id"), per_block
    )
    self_similarity = portfolios.selectExpr(
        "account_id AS one", "size(items) AS shared", "1D AS similarity"
    )
    identical_pairs = skew_safe_join(
        same_set_pairs.toDF("one", "other"), self_similarity, ["one"]
    )
    return identical_pairs.unionByName(similar_pairs.drop("a", "b")).select(
        least("one", "other").alias("account_a"),
        greatest("one", "other").alias("account_b"),
        col("shared").cast("bigint").alias("shared_tickers"),
        "similarity",
    )
