"""Predefined queries, each applying one operator to a full table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    lit,
    lower,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from foliolake.llm.decontamination import find_contamination
from foliolake.llm.exact_dedup import Deduplicator
from foliolake.llm.language import fit_language_model, identify_languages
from foliolake.llm.near_dedup import near_duplicate_groups
from foliolake.llm.piece_vocabulary import PieceVocabulary
from foliolake.llm.pieces import encode_documents
from foliolake.llm.quality import fit_quality_model, score_quality
from foliolake.llm.secret_scan import (
    SECRET_PATTERNS,
    RANDOM_KIND,
    SecretScanner,
    find_secrets,
)
from foliolake.llm.tables import Corpus, is_held_out
from foliolake.sources.scratch import make_scratch_path

QUALITY_THRESHOLD = 0.7


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    deduplicator = Deduplicator(
        spark, Corpus(spark, data_dir).path("documents"), make_scratch_path(spark)
    )
    digest = lower(F.hex("digest")).alias("text_sha256")
    return (
        deduplicator.catch_up()
        .groups()
        .select("doc_id", "keep_id", "group_size", "kept", digest)
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode to the original text."""
    documents = Corpus(spark, data_dir).documents
    return encode_documents(documents.select("doc_id", "text"), PieceVocabulary.load())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the 25% holdout set."""
    corpus = Corpus(spark, data_dir)
    model = fit_quality_model(corpus.documents, corpus.labels.filter(~is_held_out()))
    return score_quality(corpus.documents.select("doc_id", "text"), model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
        "worst_term",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarize the matched items."""
    corpus = Corpus(spark, data_dir)
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(corpus.documents, corpus.benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, counts by kind and a digest of known-pattern spans.

    A span covers the full match, including the keyword of an assignment.
    """

    def count_secrets(kind: str) -> Column:
        matches = F.filter("secrets", lambda secret: secret.kind == kind)
        return size(matches).cast("bigint").alias(f"n_{kind}")

    def build_span(secret: Column) -> Column:
        rank = array_position(lit([*SECRET_PATTERNS, RANDOM_KIND]), secret.kind)
        text = concat_ws(":", secret.kind, secret.match_start, secret.end)
        return struct(secret.match_start, rank, text.alias("text"))

    def format_spans(secrets: Column) -> Column:
        return array_join(sort_array(transform(secrets, build_span))["text"], ",")

    documents = Corpus(spark, data_dir).documents
    pattern_matches = F.filter("secrets", lambda secret: secret.kind != RANDOM_KIND)
    return find_secrets(documents.select("doc_id", "text"), SecretScanner()).select(
        "doc_id",
        *map(count_secrets, SECRET_PATTERNS),
        sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets(RANDOM_KIND),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with a model trained without the 25% holdout set."""
    documents = Corpus(spark, data_dir).documents
    model = fit_language_model(documents.filter(~is_held_out()))
    texts = documents.select("doc_id", is_held_out().alias("held_out"), "text")
    return identify_languages(texts, model)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id and size of each document's near-duplicate group."""
    return near_duplicate_groups(Corpus(spark, data_dir).documents).drop("text_key")
