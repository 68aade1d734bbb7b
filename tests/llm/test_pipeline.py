"""End-to-end pipeline tests on a synthetic corpus with cases targeting each stage."""

import random

import pytest

import corpus_pipeline
from foliolake.llm.piece_vocabulary import PieceVocabulary
from foliolake.llm.pieces import decode_documents
from foliolake.llm.selection import stored
from foliolake.llm.tables import BENCHMARK_ITEM_SCHEMA, DOCUMENT_SCHEMA, Corpus
from tests.builders import make_df, values
from tests.llm.texts import replace_random_words, generate_text, with_clashing_columns


@pytest.fixture
def corpus(spark, tmp_path):
    return Corpus(spark, str(tmp_path))


def test_each_stage_drops_only_expected_rows(spark, corpus):
    rng = random.Random(5)
    clean_docs = [
        (generate_text(rng, 150, lang), lang) for lang in ("north", "south") * 15
    ]
    benchmark_item = generate_text(rng, 12)
    drops_by_stage = {
        "language_id": [None, "", "12 34", generate_text(rng, 80, "east")],
        "exact_dedup": [clean_docs[0][0], clean_docs[1][0].replace(" ", "\n ")],
        "near_dedup": [
            replace_random_words(rng, clean_docs[2][0], 1),
            clean_docs[3][0].upper(),
        ],
        "decontamination": [f"{generate_text(rng, 90)} {benchmark_item}"],
        "tokenization": [],
    }
    rows = [
        (text, lang, "clean")
        for text, lang in [*clean_docs, (generate_text(rng, 30_000), None)]
    ]
    rows += [
        (text, None, stage) for stage, texts in drops_by_stage.items() for text in texts
    ]
    docs_df = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, *row, None) for doc_id, row in enumerate(rows)],
    )
    docs_df = with_clashing_columns(docs_df)
    make_df(spark, BENCHMARK_ITEM_SCHEMA, [(1, benchmark_item)]).write.parquet(
        corpus.path("benchmark")
    )

    expected_dtypes, remaining_ids = docs_df.dtypes, list(range(len(rows)))
    assert [name for name, _ in corpus_pipeline.STAGES] == list(drops_by_stage)
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = stored(stage(spark, docs_df, corpus.folder))
        remaining_ids = [doc_id for doc_id in remaining_ids if rows[doc_id][2] != name]
        assert values(docs_df, "doc_id") == remaining_ids
    decoded_df = decode_documents(docs_df, PieceVocabulary.load())
    assert values(decoded_df, "doc_id", "text") == [
        (doc_id, rows[doc_id][0]) for doc_id in remaining_ids
    ]


def test_empty_corpus_produces_empty_table(spark, corpus):
    make_df(spark, DOCUMENT_SCHEMA, []).write.parquet(corpus.path("documents"))
    make_df(spark, BENCHMARK_ITEM_SCHEMA, []).write.parquet(corpus.path("benchmark"))
    assert values(corpus_pipeline.run(spark, corpus.folder), "token_ids") == []
