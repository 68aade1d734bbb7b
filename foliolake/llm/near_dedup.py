"""Group near-duplicate documents by the weighted Jaccard similarity of their shingle bags.

Texts whose BagMinHash signatures match in a band share an LSH bucket. Candidate pairs are verified
against the full texts, and groups are the connected components of the verified edges.

A bucket may hold a third of the corpus. To avoid both enumerating its pairs and capping its size:

1. Identical texts are collapsed into one node.
2. Each member is compared with one pivot, the member with the largest total bucket size. This
   resolves a bucket of near duplicates with one comparison per member.
3. If a bucket still spans several groups, its members go through an exact similarity join with
   prefix and positional filtering (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near
   Duplicate Detection", WWW 2008). This misses none of their edges. Since it indexes only each
   text's rarest shingles, it does not pair texts that merely share a passage or template.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from foliolake.llm.bagminhash import Bags, compute_band_keys, compute_signatures
from foliolake.llm.batches import with_arrow_columns, to_list_array
from foliolake.llm.selection import (
    matching,
    prefilter_by_keys,
    stored,
    text_key,
    unique_column_name,
    null_safe_anti_join,
)
from foliolake.operators.components import with_connected_component
from foliolake.operators.distribution import broadcast_if_small, skew_safe_join
from foliolake.sources.scratch import materialize

_ROUNDING_TOLERANCE = 1e-9
_DOCUMENT_KEY = ["doc_id", "text_key"]
# Large buckets are salted into sub-buckets of about this many members before comparison.
_PIECE_MEMBERS = 256
_MASK_WORDS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    With the defaults, the probability that a pair shares no band is 5 in 100,000 at the threshold,
    and less than one in a million at a similarity of 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    slots_per_band: int = 5

    def sign(self, texts: pa.Array) -> list:
        """Return each text's shingle count and its bucket key for each band."""
        bags = Bags.of(texts, self.shingle_words)
        keys = compute_band_keys(
            compute_signatures(bags, self.bands * self.slots_per_band), self.bands
        )
        return [
            bags.sizes(),
            to_list_array(keys.ravel(), np.arange(len(bags) + 1) * self.bands),
        ]

    def bags(self, texts: pa.Array) -> list:
        """Return each text's distinct shingles with their counts."""
        bags = Bags.of(texts, self.shingle_words)
        columns = [bags.shingles.view(np.int64), bags.weights]
        return [
            to_list_array(
                pa.StructArray.from_arrays(columns, ["shingle", "weight"]), bags.offsets
            )
        ]

    def masks(self, texts: pa.Array) -> list:
        """Return each text's parity bitmask."""
        masks = Bags.of(texts, self.shingle_words).parities(_MASK_WORDS)
        return [to_list_array(masks.ravel(), np.arange(len(masks) + 1) * _MASK_WORDS)]

    def are_similar(self, pairs: pa.StructArray) -> list:
        """Check whether each pair of texts meets the similarity threshold."""
        left, right = (Bags.of(texts, self.shingle_words) for texts in pairs.flatten())
        return [self.suffices(left.overlaps(right), left.sizes() + right.sizes())]

    def suffices[T: (Column, np.ndarray)](self, overlap: T, total_size: T) -> T:
        """Check whether two bags with the given overlap and total size meet the threshold."""
        return (
            overlap * (1 + self.threshold)
            >= total_size * self.threshold - _ROUNDING_TOLERANCE
        )


def near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's ``class_id`` (its group's smallest ``doc_id``) and ``group_size``.

    ``kept`` marks the document with that id. Texts are lowercased and split on whitespace. A text
    shorter than a shingle counts as one shingle, and all texts without words, including nulls, form
    one group. ``text_key`` distinguishes texts with a shared or null ``doc_id`` and breaks ties;
    null ids rank last. Repeated rows get identical results. Other columns are ignored.
    """
    keyed = documents.select("doc_id", text_key().alias("text_key"), "text")
    signatures = with_arrow_columns(
        keyed, "text", similarity.sign, {"size": "bigint", "buckets": "array<long>"}
    )
    signatures = stored(signatures.withColumn("node", monotonically_increasing_id()))
    nodes = materialize(signatures.groupBy("text_key").agg(F.min("node").alias("node")))
    distinct_docs = signatures.join(nodes, "node", "left_semi")

    members = _find_shared_buckets(distinct_docs)
    candidates = materialize(
        distinct_docs.select("node", "size", *_DOCUMENT_KEY).join(
            members.groupBy("node").agg(F.sum("count").alias("crowding")), "node"
        )
    )
    texts = _fetch_node_texts(candidates, documents)
    members = materialize(
        members.drop("count").join(candidates.drop(*_DOCUMENT_KEY), "node")
    )

    edges = _verified(_pairs_with_pivots(members), texts, similarity)
    groups = materialize(
        with_connected_component(candidates.select("node"), "node", edges, "group")
    )
    unresolved_nodes = materialize(
        _find_nodes_in_mixed_buckets(members.join(groups, "node"))
    )
    if not unresolved_nodes.isEmpty():
        pairs = _pairs_across_groups(
            _build_prefix_index(unresolved_nodes, texts, similarity), similarity
        )
        edges = _verified(pairs, texts, similarity).select("group", "other_group")
        merged = with_connected_component(groups, "group", edges, "merged")
        groups = merged.select("node", col("merged").alias("group"))

    labels = nodes.join(groups, "node", "left")
    labels = labels.select("text_key", coalesce("group", "node").alias("group"))
    return _assign_group_ids(
        materialize(
            skew_safe_join(signatures.select(*_DOCUMENT_KEY), labels, ["text_key"])
        )
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per group from ``near_duplicate_groups``, preserving all columns."""
    group_members = near_duplicate_groups(documents, similarity).filter(
        "group_size > 1"
    )
    group_members = materialize(group_members.groupBy(*_DOCUMENT_KEY, "kept").count())
    join_keys = [col("doc_id"), text_key()]
    unique_docs = null_safe_anti_join(
        documents,
        group_members.filter("NOT kept OR count > 1").select(*_DOCUMENT_KEY),
        join_keys,
    )
    repeated_keys = group_members.filter("kept AND count > 1").select(*_DOCUMENT_KEY)
    if repeated_keys.isEmpty():
        return unique_docs
    key_col = unique_column_name(documents, "text_key")
    repeated_docs = matching(documents, repeated_keys, join_keys).withColumn(
        key_col, text_key()
    )
    return unique_docs.union(
        repeated_docs.dropDuplicates(["doc_id", key_col]).drop(key_col)
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``node``, ``bucket`` and member ``count`` for buckets with more than one member."""
    members = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = materialize(members.groupBy("bucket").count().filter("count > 1"))
    members = prefilter_by_keys(members, shared_buckets, col("bucket"))
    return materialize(skew_safe_join(members, shared_buckets, ["bucket"]))


def _fetch_node_texts(nodes: DataFrame, documents: DataFrame) -> DataFrame:
    """Fetch the ``text`` of each ``node``, prefiltering to avoid shuffling other documents."""
    node_keys = nodes.select(*_DOCUMENT_KEY, "node")
    filtered_docs = prefilter_by_keys(
        documents.select("doc_id", "text"), node_keys, col("doc_id")
    )
    texts = filtered_docs.select(text_key().alias("text_key"), "text").dropDuplicates(
        ["text_key"]
    )
    return stored(
        texts.join(node_keys.hint("merge"), "text_key").select("node", "text")
    )


def _pairs_with_pivots(members: DataFrame) -> DataFrame:
    rank = struct("crowding", -col("size"), "node")
    pivots = members.groupBy("bucket").agg(F.max(rank)["node"].alias("other"))
    pairs = skew_safe_join(members, pivots, ["bucket"]).filter("node != other")
    return pairs.select("node", "other").distinct()


def _verified(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the (``node``, ``other``) pairs with similar texts. Either join key may be skewed."""
    text_pairs = pairs = materialize(pairs)
    for node_col, text_col in (("node", "text"), ("other", "other_text")):
        text_lookup = prefilter_by_keys(
            texts, pairs.select(node_col), col("node")
        ).toDF(node_col, text_col)
        text_pairs = skew_safe_join(text_pairs, text_lookup, [node_col])
    text_pairs = text_pairs.select(
        *pairs.columns, struct("text", "other_text").alias("texts")
    )
    compared = with_arrow_columns(
        text_pairs, "texts", similarity.are_similar, {"similar": "boolean"}
    )
    return compared.filter("similar").drop("similar")


def _find_nodes_in_mixed_buckets(members: DataFrame) -> DataFrame:
    """Return nodes in buckets that span several groups, with those buckets' ``least_size``."""
    buckets = members.groupBy("bucket").agg(
        F.min("size").alias("least_size"), _is_mixed()
    )
    return (
        skew_safe_join(members, buckets.filter("is_mixed"), ["bucket"])
        .groupBy("node", "group", "size")
        .agg(F.min("least_size").alias("least_size"))
    )


def _build_prefix_index(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Index nodes by each shingle (``bucket``) that could be the rarest they share with a match.

    In that case the overlap is at most ``bound``: the node's total weight for that shingle and all
    more frequent ones. Shingles that occur in only one group are excluded.
    """
    bag_schema = {"bag": "array<struct<shingle: bigint, weight: bigint>>"}
    texts = stored(texts.join(nodes, "node"))
    masks = with_arrow_columns(texts, "text", similarity.masks, {"mask": "array<long>"})
    shingles = with_arrow_columns(texts, "text", similarity.bags, bag_schema).select(
        *nodes.columns, inline("bag")
    )
    shared_shingles = shingles.groupBy("shingle").agg(
        count("*").alias("frequency"), _is_mixed()
    )
    shared_shingles = broadcast_if_small(
        shared_shingles.filter("is_mixed").drop("is_mixed")
    )

    frequency_window = Window.partitionBy("node").orderBy(desc("frequency"), "shingle")
    min_match_size = greatest("least_size", col("size") * similarity.threshold)
    return materialize(
        skew_safe_join(
            prefilter_by_keys(shingles, shared_shingles, col("shingle")),
            shared_shingles,
            ["shingle"],
        )
        .withColumn("bound", F.sum("weight").over(frequency_window))
        .filter(similarity.suffices(col("bound"), col("size") + min_match_size))
        .select(col("shingle").alias("bucket"), "node", "group", "size", "bound")
        .join(masks.select("node", "mask").hint("merge"), "node")
    )


def _is_mixed() -> Column:
    return (F.min("group") < F.max("group")).alias("is_mixed")


def _pairs_across_groups(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return cross-group pairs that share a bucket and pass the overlap bound and bitmask filters.

    Only members outside a bucket's largest group probe for matches, which avoids comparisons within
    that group. They are replicated to every salted sub-bucket to spread the work across tasks.
    """
    buckets = (
        members.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "group"))["group"].alias("largest"),
            ceil(F.sum("count") / _PIECE_MEMBERS).alias("pieces"),
        )
    )
    members = skew_safe_join(members, buckets, ["bucket"])
    probes = members.filter("group != largest").withColumn(
        "piece", explode(sequence(lit(0), col("pieces") - 1))
    )
    salted_members = members.select(
        "bucket",
        pmod(xxhash64("node"), "pieces").alias("piece"),
        col("node").alias("other"),
        *(
            col(name).alias(f"other_{name}")
            for name in ("group", "size", "bound", "mask")
        ),
    )
    total_size = expr("size + other_size")
    hamming_distance = sum(
        expr(f"bit_count(mask[{i}] ^ other_mask[{i}])") for i in range(_MASK_WORDS)
    )
    is_candidate = similarity.suffices(
        least("bound", "other_bound", (total_size - hamming_distance) / 2), total_size
    )
    return (
        probes.join(salted_members.hint("merge"), ["bucket", "piece"])
        .filter(is_candidate & expr("other_group = largest OR other_group < group"))
        .select("node", "other", "group", "other_group")
        .distinct()
    )


def _assign_group_ids(rows: DataFrame) -> DataFrame:
    rank = struct(isnull("doc_id").alias("no_id"), *_DOCUMENT_KEY)
    groups = rows.groupBy("group").agg(
        F.min(rank).alias("first"), count("*").alias("group_size")
    )
    return skew_safe_join(rows, groups, ["group"]).select(
        "doc_id",
        col("first.doc_id").alias("class_id"),
        "group_size",
        (rank == col("first")).alias("kept"),
        "text_key",
    )
