"""Pairwise statistics as blocked matrix products.

Items are hashed into blocks, and each pair of blocks is a tile: one bounded task that multiplies
two small matrices. Row pairs are never shuffled, and task size is independent of the data volume.
"""

import math
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

TILE_KEY = ("low_block", "high_block")
_TASKS_PER_CORE = 4

Kernel = Callable[[pd.DataFrame], pd.DataFrame]


def block_count(num_items: int, block_size: int) -> int:
    """Return the number of blocks needed at about ``block_size`` items per block."""
    return max(1, math.ceil(num_items / block_size))


def tile_count(num_blocks: int) -> int:
    """Return the number of unordered block pairs, including self-pairs."""
    return num_blocks * (num_blocks + 1) // 2


def hash_to_block(key: str, num_blocks: Column | int) -> Column:
    """Hash a key to a zero-based block index."""
    return pmod(xxhash64(key), lit(num_blocks)).cast("int")


def replicate_to_tiles(df: DataFrame, partner_blocks: Column) -> DataFrame:
    """Replicate each row to the tiles pairing its ``block`` with each of ``partner_blocks``."""
    return (
        df.withColumn("_partner", explode(partner_blocks))
        .withColumn("low_block", least("block", "_partner"))
        .withColumn("high_block", greatest("block", "_partner"))
        .drop("_partner")
    )


def apply_per_tile(
    df: DataFrame, keys: Sequence[str], num_tiles: int, kernel: Kernel, schema: str
) -> DataFrame:
    """Apply ``kernel`` to the rows of each tile. ``num_tiles`` may be an estimate.

    Tiles are small but compute-intensive, so size-based coalescing would pack them into too few
    tasks. The partition count is derived from the number of tiles instead.
    """
    num_partitions = min(
        num_tiles, _TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )
    return (
        df.repartition(num_partitions, *keys)
        .groupBy(*keys)
        .applyInPandas(kernel, schema)
    )


def apply_to_all_pairs(
    items: DataFrame, key: str, block_size: int, kernel: Kernel, schema: str
) -> DataFrame:
    """Apply ``kernel`` to tiles that cover each pair of the materialized ``items`` once."""
    num_blocks = block_count(items.count(), block_size)
    blocked = items.withColumn("block", hash_to_block(key, num_blocks))
    tiled = replicate_to_tiles(blocked, sequence(lit(0), lit(num_blocks - 1)))
    return apply_per_tile(tiled, TILE_KEY, tile_count(num_blocks), kernel, schema)
