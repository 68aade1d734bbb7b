"""Corpus pipeline: language filtering, exact and near deduplication, decontamination, tokenization.

Each stage consumes the full output of the previous one. The four filter stages return the retained
documents unchanged, with all their columns. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from foliolake.llm.decontamination import drop_contaminated
from foliolake.llm.exact_dedup import drop_exact_duplicates
from foliolake.llm.language import drop_unidentified, fit_language_model
from foliolake.llm.near_dedup import drop_near_duplicates
from foliolake.llm.piece_vocabulary import PieceVocabulary
from foliolake.llm.pieces import encode_documents
from foliolake.llm.selection import stored
from foliolake.llm.tables import Corpus, is_held_out


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no confidently identified language, including null and empty texts.

    The model is trained on documents with a language label and applied to unlabeled ones as well.
    """
    return drop_unidentified(docs, fit_language_model(docs.filter(~is_held_out())))


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the smallest id even if that row repeats."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null texts are kept."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids. A null text produces no tokens."""
    return encode_documents(docs, PieceVocabulary.load())


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", keep_distinct_texts),
    ("near_dedup", keep_one_of_similar_texts),
    ("decontamination", keep_uncontaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the output of each filter."""
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    docs = Corpus(spark, sf_dir).documents
    for stage in filter_stages:
        docs = stored(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
