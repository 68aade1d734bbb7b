"""Detect benchmark contamination in documents using winnowing.

Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting", SIGMOD
2003. Each window of words is fingerprinted by its minimum k-gram hash, with k half the window size.
Adjacent windows usually share a fingerprint and identical windows always do, so no shared span of
window length is missed. Documents and benchmark items are joined on fingerprint, then each
candidate is expanded into the windows it represents, which are compared word for word.

Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Full texts are not
shuffled: each task prefilters candidates with a Bloom filter of the benchmark fingerprints.
"""

from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    inline,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    when,
)

from foliolake.llm.batches import (
    with_arrow_columns,
    to_list_array,
    lengths_to_offsets,
    lengths_to_group_ids,
)
from foliolake.llm.selection import (
    build_bloom_filter,
    might_contain,
    stored,
    text_key,
    null_safe_anti_join,
)
from foliolake.llm.words import PUNCTUATION_SPLIT_TABLE, Words
from foliolake.operators.distribution import skew_safe_join

WINDOW_WORDS = 10

# A seed is a run of consecutive windows that share a fingerprint. It stores the window size, the
# index of the run's first word, and all words in the run.
_SEED_TYPE = "struct<fingerprint: bigint, size: int, start: bigint, words: string>"
_WINNOWED_SCHEMA = {"n_words": "bigint", "seeds": f"array<{_SEED_TYPE}>"}
_DOCUMENT_KEY = ["doc_id", "text_key"]


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return one row per document with its overlap with the benchmark (``item_id``, ``text``).

    A window is any ``window`` consecutive words of an item, or the whole item if it is shorter.
    ``spans`` holds the zero-based, end-exclusive ranges of document words covered by matching
    windows. ``n_hit`` counts those words, and ``item_ids`` is the sorted list of matched items.

    Null and empty texts have no words in either input, and an empty benchmark matches nothing.
    Items with a null id still match but are not listed. Duplicate items count once, while duplicate
    documents each get a row. ``text_key`` distinguishes texts with the same or a null ``doc_id``.
    Other columns are ignored.
    """
    items_df = with_arrow_columns(
        benchmark_df.select("item_id", "text"),
        "text",
        partial(_winnow_items, window),
        _WINNOWED_SCHEMA,
    )
    items_df = stored(
        _expand_seeds(items_df.select("item_id", inline("seeds")))
        .drop("start")
        .distinct()
    )
    hashes_df = items_df.select("fingerprint").distinct()
    sizes = [row.size for row in items_df.select("size").distinct().collect()]
    winnow_batch = partial(_winnow_documents, sizes, build_bloom_filter(hashes_df))

    keyed_df = docs_df.select("doc_id", text_key().alias("text_key"), "text")
    winnowed_df = stored(
        with_arrow_columns(keyed_df, "text", winnow_batch, _WINNOWED_SCHEMA)
    )
    seeds_df = winnowed_df.select("text_key", inline("seeds")).distinct()
    candidates_df = _expand_seeds(
        skew_safe_join(seeds_df, hashes_df, ["fingerprint"], "left_semi")
    )
    matches_df = skew_safe_join(
        candidates_df, items_df, ["fingerprint", "size", "words"]
    )

    hits_df = skew_safe_join(
        winnowed_df.drop("seeds"), _merge_match_spans(matches_df), ["text_key"], "left"
    )
    return hits_df.select(
        *_DOCUMENT_KEY,
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns."""
    hits_df = find_contamination(docs_df, benchmark_df, window).filter("n_hit > 0")
    return null_safe_anti_join(
        docs_df, hits_df.select(*_DOCUMENT_KEY), [col("doc_id"), text_key()]
    )


def winnow(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint each span of ``window`` words, collapsing consecutive duplicates into runs.

    Returns each run's fingerprint and the starting word indices of its first and last windows.
    """
    k = (window + 1) // 2
    gram_hashes = words.grams(k)
    min_hashes = gram_hashes.copy()
    for shift in range(1, window - k + 1):
        np.minimum(min_hashes[:-shift], gram_hashes[shift:], out=min_hashes[:-shift])
    is_window_start = words.remaining() >= window
    continues_run = np.zeros(len(min_hashes) + 1, bool)
    continues_run[1:-1] = is_window_start[1:] & (min_hashes[1:] == min_hashes[:-1])
    continues_run[words.offsets] = False
    run_starts = np.flatnonzero(is_window_start & ~continues_run[:-1])
    return (
        min_hashes[run_starts],
        run_starts,
        np.flatnonzero(is_window_start & ~continues_run[1:]),
    )


def _winnow_items(window: int, texts: pa.Array) -> list:
    """Winnow benchmark items, capping the window size at each item's word count."""
    words = Words.of(texts, PUNCTUATION_SPLIT_TABLE)
    window_sizes = np.minimum(words.counts, window)[lengths_to_group_ids(words.counts)]
    runs = ((size, *winnow(words, size)) for size in np.unique(window_sizes).tolist())
    return _build_seed_columns(
        words, ((*run, window_sizes[run[2]] == run[0]) for run in runs)
    )


def _winnow_documents(sizes: list[int], known: np.ndarray, texts: pa.Array) -> list:
    """Winnow documents at each benchmark window size, pruning with the ``known`` Bloom filter."""
    words = Words.of(texts, PUNCTUATION_SPLIT_TABLE)
    runs = ((size, *winnow(words, size)) for size in sizes)
    return _build_seed_columns(
        words, ((*run, might_contain(known, run[1])) for run in runs)
    )


def _build_seed_columns(words: Words, runs: Iterable[tuple]) -> list:
    """Build ``_WINNOWED_SCHEMA`` columns from window sizes, ``winnow`` output and filter masks."""
    rows = []
    for size, fingerprints, firsts, lasts, mask in runs:
        text_ids = np.searchsorted(words.offsets, firsts[mask], "right") - 1
        columns = text_ids, fingerprints[mask].view(np.int64), firsts[mask], lasts[mask]
        for text_id, fingerprint, first, last in zip(
            *(column.tolist() for column in columns)
        ):
            start = first - words.offsets[text_id]
            rows.append(
                (text_id, fingerprint, size, start, words.phrase(first, last + size))
            )
    text_ids, *fields = zip(*sorted(rows)) if rows else [()] * 5
    types = {
        "fingerprint": "int64",
        "size": "int32",
        "start": "int64",
        "words": "string",
    }
    seeds = pa.StructArray.from_arrays(
        list(map(pa.array, fields, types.values())), list(types)
    )
    seed_counts = np.bincount(np.array(text_ids, int), minlength=len(words.counts))
    return [words.counts, to_list_array(seeds, lengths_to_offsets(seed_counts))]


def _expand_seeds(seeds_df: DataFrame) -> DataFrame:
    """Explode each seed into one row per window, with that window's ``start`` and ``words``."""
    shift = explode(sequence(lit(0), F.size("words") - col("size")))
    return (
        seeds_df.withColumn("words", split("words", " "))
        .withColumn("shift", shift)
        .withColumn("start", col("start") + col("shift"))
        .withColumn(
            "words", array_join(F.slice("words", col("shift") + 1, "size"), " ")
        )
        .drop("shift")
    )


def _merge_match_spans(matches_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matching windows into spans, once per distinct text."""
    window_spec = Window.partitionBy("text_key").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_span_start = col("start") > coalesce(prev_max_end, lit(-1))
    return (
        matches_df.select("text_key", "item_id", "start", expr("start + size AS end"))
        .withColumn("opening", when(is_span_start, col("start")))
        .withColumn("start", F.max("opening").over(window_spec))
        .groupBy("text_key", "start")
        .agg(F.max("end").alias("end"), collect_set("item_id").alias("item_ids"))
        .groupBy("text_key")
        .agg(
            F.sum(col("end") - col("start")).alias("n_hit"),
            sort_array(collect_list(struct("start", "end"))).alias("spans"),
            sort_array(array_distinct(flatten(collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
    )
