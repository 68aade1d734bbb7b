"""Tests for the additive model and the quality classifier."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from foliolake.llm import queries
from foliolake.llm.additive_model import fit_additive_model
from foliolake.llm.quality import fit_quality_model, score_quality
from foliolake.llm.tables import LABEL_SCHEMA, Corpus, is_held_out
from foliolake.llm.text_features import FEATURES, extract_text_features
from tests.builders import make_df, values
from tests.compare import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, with_clashing_columns


def test_features_are_full_text_ratios_independent_of_other_texts_in_batch():
    text = "Go go on!\nGO 42."
    features = dict(
        zip(FEATURES, extract_text_features(pa.array([text]))[0], strict=True)
    )
    expected = {
        "words": 5,
        "upper_case": 3 / 16,
        "stutters": 0.2,
        "repeated_words": 0.4,
    }
    assert {name: features[name] for name in expected} == pytest.approx(expected)
    assert features["finished_lines"] == 0.5

    texts = ["42.", text, text, *EDGE_CASE_TEXTS[:-1], "go"]
    unbatched = [
        extract_text_features(pa.array([sample], pa.string()))[0] for sample in texts
    ]
    assert np.array_equal(extract_text_features(pa.array(texts)), unbatched)


def test_label_depending_on_feature_pair_requires_interaction_term():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)

    def accuracy(model):
        return np.mean((model.log_odds(features[3000:]) > 0) == labels[3000:])

    assert (
        accuracy(fit_additive_model(features[:3000], labels[:3000], interactions=0))
        < 0.6
    )
    model = fit_additive_model(features[:3000], labels[:3000], interactions=1)
    assert accuracy(model) > 0.95
    assert [term for term in model.tables if len(term) == 2] == [(1, 3)]


def test_held_out_recall_is_high_for_both_classes(spark, large_dir):
    scores_df = queries.quality_scores(spark, large_dir).where("held_out")
    labelled_pdf = scores_df.join(Corpus(spark, large_dir).labels, "doc_id").toPandas()
    assert len(labelled_pdf) > 500
    assert (
        (labelled_pdf.predicted == labelled_pdf.quality)
        .groupby(labelled_pdf.quality)
        .mean()
        > 0.95
    ).all()


def test_held_out_labels_do_not_affect_scores(spark, small_dir, tmp_path):
    original = Corpus(spark, small_dir)
    modified = Corpus(spark, str(tmp_path))
    flipped_label = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    original.labels.withColumn("quality", flipped_label).write.parquet(
        modified.path("labels")
    )
    docs_df = original.documents.select("doc_id", "text")
    docs_df.repartition(3).write.parquet(modified.path("documents"))
    assert_same_rows(
        *(
            queries.quality_scores(spark, corpus.folder)
            for corpus in (original, modified)
        )
    )


def test_scoring_handles_edge_case_rows_and_labels_and_reports_worst_term(
    spark, passages
):
    texts = passages * 2 + [text.upper() for text in passages] * 2
    labels = [(doc_id, int(text.islower()), None) for doc_id, text in enumerate(texts)]
    labels += [labels[0], (None, 1, 0), (1, None, 0), (2, 7, 0), (999, 0, 0)]
    model = fit_quality_model(
        with_clashing_columns(documents(spark, texts)),
        make_df(spark, LABEL_SCHEMA, labels),
    )

    input_df = with_clashing_columns(
        documents(spark, [texts[0], texts[-1], *EDGE_CASE_TEXTS])
    )
    good, bad, null, empty, *rest = (
        score_quality(input_df, model).orderBy("doc_id").collect()
    )
    assert good.score > 0.9 > 0.1 > bad.score
    assert bad.worst_term in ("lower_case", "upper_case")
    assert null.score == empty.score and all(
        0 <= row.score <= 1 for row in [null, *rest]
    )
    assert score_quality(input_df.limit(0), model).isEmpty()


def test_scores_are_neutral_without_labels_and_favour_the_only_training_class(
    spark, passages
):
    docs_df = documents(spark, passages)
    labels_df = make_df(spark, LABEL_SCHEMA, [(0, 1, 0), (1, 1, 0)])
    assert set(
        values(
            score_quality(docs_df, fit_quality_model(docs_df, labels_df.limit(0))),
            "score",
        )
    ) == {0.5}
    assert (
        min(
            values(
                score_quality(docs_df, fit_quality_model(docs_df, labels_df)), "score"
            )
        )
        > 0.9
    )
