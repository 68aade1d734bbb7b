"""Jaccard set similarity join using prefix filtering.

Items are sorted by ascending frequency. Two sets with a large overlap have their two rarest shared
items in both prefixes, so only item pairs from those prefixes become bucket keys. Frequent items
rarely appear in a prefix, whose length depends on the set's size. There are no false negatives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    call_function,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from foliolake.functions.columns import prevent_inlining
from foliolake.operators.distribution import broadcast_if_small, skew_safe_join
from foliolake.operators.tiles import hash_to_block
from foliolake.sources.scratch import materialize

_FLOAT_TOLERANCE = 1e-9


def find_similar_sets(
    sets: DataFrame, threshold: float, min_size: int, block_size: int
) -> DataFrame:
    """Return set pairs ``a`` and ``b`` whose Jaccard ``similarity`` is at least ``threshold``.

    ``sets`` has an ``id`` and an array of at least ``min_size`` distinct ``items``. The output
    column ``shared`` is the size of the intersection.
    """
    # The size difference and the masks' Hamming distance are lower bounds on the symmetric difference.
    min_difference = expr("greatest(abs(a.size - b.size), bit_count(a.mask ^ b.mask))")
    combined_size = col("a.size") + col("b.size")
    can_meet_threshold = (combined_size - min_difference) / (
        combined_size + min_difference
    ) >= threshold
    is_candidate = expr("(a.size, a.id) < (b.size, b.id)") & can_meet_threshold
    bucketed = assign_prefix_buckets(sets, threshold, min_size)
    pairs = self_join_buckets(
        bucketed, is_candidate, block_size, col("as_smaller")
    ).distinct()

    for side in ("a", "b"):
        pairs = skew_safe_join(
            pairs, sets.select("id", "items").toDF(side, f"items_{side}"), [side]
        )
    union_size = F.size("items_a") + F.size("items_b") - col("shared")
    return (
        pairs.withColumn(
            "shared", prevent_inlining(F.size(array_intersect("items_a", "items_b")))
        )
        .select("a", "b", "shared", (col("shared") / union_size).alias("similarity"))
        .filter(col("similarity") >= threshold)
    )


def assign_prefix_buckets(
    sets: DataFrame, threshold: float, min_size: int
) -> DataFrame:
    """Return one row per set and prefix ``bucket`` in which it could match a similar set.

    Matching a larger set requires more overlap than matching a smaller one, so a shorter prefix is
    enough. Buckets from that shorter prefix are flagged ``as_smaller``.
    """
    size = col("size")
    items = col("items")
    last_index = col("last")

    def min_overlap(combined_size: Column | int) -> Column | float:
        return combined_size * threshold / (1 + threshold) - _FLOAT_TOLERANCE

    set_items = sets.select("id", explode("items").alias("item"))
    rarest_first = sort_array(collect_list(struct("count", "item")))["item"].alias(
        "items"
    )
    sorted_sets = (
        skew_safe_join(set_items, set_items.groupBy("item").count(), ["item"])
        .groupBy("id")
        .agg(rarest_first)
    )
    sorted_sets = materialize(
        sorted_sets.withColumns({"size": F.size(items), "mask": _item_bitmask(items)})
    )

    items_per_key = 2 if min_overlap(2 * min_size) > 1 else 1
    max_overlap = size - last_index - 1 + items_per_key
    min_match_size = greatest(size * threshold, lit(min_size))
    first_item = explode(
        F.slice(items, 1, last_index) if items_per_key == 2 else array("item")
    )
    return (
        sorted_sets.select("*", posexplode(items).alias("last", "item"))
        .filter(max_overlap >= min_overlap(size + min_match_size))
        .withColumn("as_smaller", max_overlap >= min_overlap(2 * size))
        .withColumn("first", first_item)
        .select(
            "id",
            "size",
            "mask",
            "as_smaller",
            xxhash64("first", "item").alias("bucket"),
        )
    )


def self_join_buckets(
    df: DataFrame,
    join_condition: Column,
    block_size: int,
    left_filter: Column | str = "true",
) -> DataFrame:
    """Self-join on ``bucket`` and return the ids ``a`` and ``b`` of matching row pairs.

    ``join_condition`` refers to the two rows as the structs ``a`` and ``b``. It is pushed into the
    join, so non-matching pairs are never emitted. ``left_filter`` restricts the rows used as ``a``.
    Skewed buckets are split into blocks and compared across multiple tasks.
    """
    bucket_sizes = df.groupBy("bucket").count().filter("count > 1")
    block_counts = bucket_sizes.select(
        "bucket", ceil(col("count") / block_size).cast("int").alias("blocks")
    )
    blocked = skew_safe_join(df, broadcast_if_small(block_counts), ["bucket"])

    def build_join_side(
        side_df: DataFrame, alias: str, block_col: str, other_block_col: str
    ) -> DataFrame:
        return side_df.select(
            "bucket",
            struct(*df.drop("bucket").columns).alias(alias),
            hash_to_block("id", col("blocks")).alias(block_col),
            explode(sequence(lit(0), col("blocks") - 1)).alias(other_block_col),
        )

    left = build_join_side(blocked.filter(left_filter), "a", "block_a", "block_b")
    right = build_join_side(blocked, "b", "block_b", "block_a")
    joined = left.join(right.hint("merge"), ["bucket", "block_a", "block_b"])
    return joined.filter(join_condition).selectExpr("a.id AS a", "b.id AS b")


def _item_bitmask(items: Column) -> Column:
    """Return a 64-bit mask in which each item sets the bit it hashes to."""

    def set_bit(mask: Column, item: Column) -> Column:
        bit = call_function(
            "shiftleft", lit(1).cast("bigint"), pmod(F.hash(item), lit(64))
        )
        return mask.bitwiseOR(bit)

    return aggregate(items, lit(0).cast("bigint"), set_bit)
