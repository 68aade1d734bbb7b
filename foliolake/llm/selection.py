"""Filter a wide table by key, using a Bloom filter to avoid shuffling unrelated text.

Per-document decisions are narrow rows, but too numerous to broadcast. A Bloom filter of their keys
is bounded in size, so it can be broadcast instead. Only rows that pass it reach the exact join. If
the filter saturates, more false positives reach the join, but the result is unchanged.
"""

import operator
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    get,
    lit,
    sha2,
    shiftright,
    substring,
    unhex,
    xxhash64,
)

from foliolake.sources.scratch import materialize, make_scratch_path

# Maximum Bloom filter size in 64-bit words (32 MB). Each key sets four bits in a single word.
FILTER_WORDS = 1 << 22
_MIN_FILTER_WORDS = 1 << 14
_KEYS_PER_WORD = 4
_BIT_SHIFTS = (0, 6, 12, 18)
_WORD_SHIFT = 24


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as compressed Parquet in shared scratch storage and read it back."""
    scratch_path = make_scratch_path(rows.sparkSession)
    rows.write.option("compression", "zstd").parquet(scratch_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_path)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def text_key(text: str = "text") -> Column:
    """Return a 128-bit digest of a text column for use as a join key. Null is treated as empty."""
    return unhex(substring(sha2(coalesce(text, lit("")), 256), 1, 32))


def prefilter_by_keys(rows: DataFrame, keys: DataFrame, on: Column) -> DataFrame:
    """Keep ``rows`` where ``on`` is in the first column of ``keys``, allowing false positives."""
    return rows.filter(_might_match_keys(on, keys))


def matching(rows: DataFrame, keys: DataFrame, on: Sequence[Column]) -> DataFrame:
    """Return ``rows`` whose ``on`` values match a row of ``keys`` (null-safe semi join)."""
    return _null_safe_join(prefilter_by_keys(rows, keys, on[0]), keys, on, "left_semi")


def null_safe_anti_join(
    rows: DataFrame, keys: DataFrame, on: Sequence[Column]
) -> DataFrame:
    """Return ``rows`` whose ``on`` values match no row of ``keys``, using null-safe equality."""
    keys = materialize(keys)
    is_candidate = _might_match_keys(on[0], keys)
    return rows.filter(~is_candidate).union(
        _null_safe_join(rows.filter(is_candidate), keys, on, "left_anti")
    )


def build_bloom_filter(hashes: DataFrame) -> np.ndarray:
    """Build a Bloom filter of at most ``FILTER_WORDS`` words from a column of 64-bit hashes."""
    target_size = max(
        _MIN_FILTER_WORDS, 1 << (hashes.count() // _KEYS_PER_WORD).bit_length()
    )
    size = min(target_size, FILTER_WORDS)
    word_index, mask = _word_index_and_mask(hashes[0], size)
    words = hashes.groupBy(word_index).agg(bit_or(mask)).toArrow()
    bits = np.zeros(size, np.int64)
    bits[words[0].to_numpy()] = words[1].to_numpy()
    return bits.view(np.uint64)


def might_contain(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each hash against a filter from ``build_bloom_filter``, with no false negatives."""
    words = bits[(hashes >> np.uint64(_WORD_SHIFT)).astype(np.int64) & (len(bits) - 1)]
    probes = (
        words >> (hashes >> np.uint64(shift) & np.uint64(63)) for shift in _BIT_SHIFTS
    )
    return reduce(operator.and_, probes) & np.uint64(1) > 0


def _might_match_keys(value: Column, keys: DataFrame) -> Column:
    """Build a Bloom filter predicate on the first key only, to avoid hashing discarded text."""
    bits = build_bloom_filter(keys.select(xxhash64(keys[0]))).view(np.int64)
    # A scalar subquery sends the array to all tasks without inlining it in every printed plan.
    words = keys.sparkSession.createDataFrame(pa.table({"bits": [bits]})).scalar()
    word_index, mask = _word_index_and_mask(
        xxhash64(value.cast(keys.schema[0].dataType)), len(bits)
    )
    return get(words, word_index).bitwiseAND(mask) == mask


def _word_index_and_mask(key_hash: Column, size: int) -> tuple[Column, Column]:
    one = lit(1).cast("bigint")
    positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in _BIT_SHIFTS
    )
    bits = (call_function("shiftleft", one, position) for position in positions)
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    return shiftright(key_hash, _WORD_SHIFT).bitwiseAND(size - 1).cast("int"), mask


def _null_safe_join(
    rows: DataFrame, keys: DataFrame, on: Sequence[Column], how: str
) -> DataFrame:
    key_names = [unique_column_name(rows, f"key_{i}") for i in range(len(on))]
    conditions = (
        value.eqNullSafe(col(name)) for value, name in zip(on, key_names, strict=True)
    )
    return rows.join(keys.toDF(*key_names), reduce(operator.and_, conditions), how)
