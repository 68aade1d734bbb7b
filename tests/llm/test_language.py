"""Tests for compression-based language identification."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, explode, lit, sequence, split, when

from foliolake.llm import queries
from foliolake.llm.language import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from foliolake.llm.tables import Corpus, is_held_out
from tests.builders import make_df, values
from tests.compare import assert_same_rows
from tests.llm.texts import (
    assert_columns_preserved,
    documents,
    generate_text,
    with_clashing_columns,
)

LABELLED_TEXT_SCHEMA = {"lang": "string", "text": "string"}


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(1)
    rows = [
        (lang, generate_text(rng, 200, lang))
        for lang in ("north", "south")
        for _ in range(20)
    ]
    return make_df(
        spark,
        LABELLED_TEXT_SCHEMA,
        [*rows, (None, "unlabelled"), ("digits", "123"), ("none", None)],
    )


def identify(spark, model, texts):
    return (
        identify_languages(documents(spark, texts), model).orderBy("doc_id").collect()
    )


def test_held_out_documents_are_identified_and_clean_ones_are_kept(spark, large_dir):
    corpus = Corpus(spark, large_dir)
    predictions = (
        queries.languages(spark, large_dir)
        .where("held_out")
        .join(corpus.documents, "doc_id")
    )
    predictions = (
        predictions.join(corpus.labels, "doc_id", "left").drop("text").toPandas()
    )
    assert (
        (predictions.lang_pred == predictions.lang).groupby(predictions.lang).mean()
        > 0.97
    ).all()
    assert predictions.rejected[predictions.quality == 1].mean() < 0.01
    assert predictions.score.between(0, 1).all()


def test_held_out_labels_and_row_order_do_not_affect_predictions(
    spark, small_dir, tmp_path
):
    masked_lang = when(is_held_out(), "other").otherwise(col("lang"))
    masked_df = Corpus(spark, small_dir).documents.withColumn("lang", masked_lang)
    masked_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        queries.languages(spark, str(tmp_path)), queries.languages(spark, small_dir)
    )


def test_low_margin_text_is_rejected_but_still_has_a_prediction(spark, examples):
    rng = random.Random(2)
    texts = [generate_text(rng, 40, lang) for lang in ("north", "south", "east")]
    north, south, unseen = identify(spark, fit_language_model(examples), texts)
    assert [(row.lang_pred, row.rejected) for row in (north, south, unseen)] == [
        ("north", False),
        ("south", False),
        ("north", True),
    ]
    assert unseen.score < 0.5 < min(north.score, south.score)


def test_short_sentences_are_identified_and_kept(spark, large_dir):
    docs_df = Corpus(spark, large_dir).documents
    model = fit_language_model(docs_df.where(~is_held_out()))
    sentence = array_join(F.slice(split("text", r"\s+"), 20, 5), " ").alias("sentence")
    scored_docs_df = identify_languages(
        docs_df.where(is_held_out()).select("lang", "text", sentence), model
    )
    monolingual_df = scored_docs_df.where("margin > 0.15 AND sentence RLIKE '( .+){4}'")
    predictions = identify_languages(
        monolingual_df.selectExpr("lang", "sentence AS text"), model
    ).toPandas()
    assert len(predictions) > 500
    assert (predictions.lang_pred == predictions.lang).mean() > 0.97
    assert predictions.rejected.mean() < 0.03


def test_prediction_uses_full_text_and_is_case_insensitive(spark, examples):
    rng = random.Random(3)
    text = f"{generate_text(rng, 5000, 'north')} {generate_text(rng, 50_000, 'south').upper()}"
    assert identify(spark, fit_language_model(examples), [text])[0].lang_pred == "south"


def test_texts_without_letters_are_undetermined_and_dropped(spark, examples):
    model = fit_language_model(examples)
    texts = [None, "", " 42 !?", "😀", generate_text(random.Random(4), 30)]
    assert sorted(model.dictionaries) == ["north", "south"]
    assert [row[1:] for row in identify(spark, model, texts[:-1])] == [
        ("und", 0, 0, True)
    ] * 4

    input_df = with_clashing_columns(documents(spark, texts))
    identified_df = drop_unidentified(input_df.union(input_df), model)
    assert values(identified_df, "doc_id") == [4, 4]
    assert_columns_preserved(identified_df, input_df)
    assert drop_unidentified(input_df.limit(0), model).isEmpty()


def test_duplicate_training_texts_do_not_affect_model(examples):
    duplicates_df = (
        examples.limit(1).select("*", explode(sequence(lit(1), lit(999)))).drop("col")
    )
    assert fit_language_model(examples.union(duplicates_df)) == fit_language_model(
        examples
    )


def test_fit_with_zero_one_or_too_many_languages(spark, examples):
    texts = [generate_text(random.Random(5), 40, lang) for lang in ("north", "east")]
    single_lang_rows = identify(
        spark, fit_language_model(examples.where("lang = 'north'")), texts
    )
    assert [(row.lang_pred, row.rejected) for row in single_lang_rows] == [
        ("north", False),
        ("north", True),
    ]
    untrained_rows = identify(
        spark, fit_language_model(examples.limit(0)), [texts[0], ""]
    )
    assert [(row.lang_pred, row.rejected) for row in untrained_rows] == [
        ("und", False),
        ("und", True),
    ]
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_model(examples, max_languages=1)
