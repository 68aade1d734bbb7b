"""Tests for SentencePiece encoding and decoding."""

import os
import random
import time
from functools import cache

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from foliolake.llm import queries
from foliolake.llm.piece_viterbi import Segmenter
from foliolake.llm.piece_vocabulary import BYTE, NORMAL, PieceVocabulary
from foliolake.llm.pieces import decode, decode_documents, encode, encode_documents
from foliolake.llm.tables import Corpus
from foliolake.llm.vocabularies import read_vocabulary
from tests.builders import values
from tests.llm.texts import EDGE_CASE_TEXTS, documents

MODEL = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def segmenter():
    return Segmenter(PieceVocabulary.load())


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    )


def test_document_token_ids_match_sentencepiece(spark, small_dir, library):
    texts = values(Corpus(spark, small_dir).documents, "doc_id", "text")
    actual = values(
        queries.sentence_pieces(spark, small_dir), "doc_id", "token_ids", "round_trip"
    )
    assert actual == [(doc_id, library.encode(text), True) for doc_id, text in texts]


def test_concatenated_pieces_and_tied_merges_match_sentencepiece(segmenter, library):
    rng = random.Random(2)
    pieces = [
        library.id_to_piece(token_id).replace("▁", " ")
        for token_id in range(259, len(library))
    ]
    texts = ["".join(rng.choices(pool, k=20)) for pool in [pieces, pieces[:500]] * 500]
    texts += [
        " " * count + "a" * count + "=" * count + " " * count for count in range(70)
    ]
    assert encode(segmenter, pa.array(texts)).to_pylist() == library.encode(texts)


def test_long_words_match_sentencepiece_within_time_limit(segmenter, library):
    rng = random.Random(4)
    texts = [
        f"a{unit * count}h"
        for unit in ("x", " ", "-=", "the")
        for count in (1100, 2047)
    ]
    texts += ["".join(rng.choices("eatn", k=1500)), "x" * 1_000_000]
    start_time = time.process_time()
    encoded = encode(segmenter, pa.array(texts))
    assert time.process_time() - start_time < 10
    assert encoded.to_pylist() == library.encode(texts)


@pytest.mark.parametrize("length", [1100, 1101])
def test_long_word_suffix_can_affect_prefix_segmentation(length):
    # In this synthetic vocabulary later pairs merge first, so merges apply from right to left.
    word = "".join(map(chr, range(0x4E00, 0x4E00 + length)))
    pieces = [" ", *word, *(word[i : i + 2] for i in range(length - 1))]
    entries = [(piece, float(rank), NORMAL) for rank, piece in enumerate(pieces)]
    entries += [(f"<0x{value:02X}>", 0.0, BYTE) for value in range(256)]
    (ids,) = encode(
        Segmenter(PieceVocabulary(entries, True)), pa.array([word])
    ).to_pylist()
    pairs = [word[i : i + 2] for i in range(length % 2, length, 2)]
    assert [pieces[token_id] for token_id in ids] == [" ", *word[: length % 2], *pairs]


@settings(deadline=None)
@given(st.lists(st.text() | st.text(" \n\0▁<s>th😀"), min_size=1, max_size=5))
def test_arbitrary_text_round_trips(segmenter, library, texts):
    encoded = encode(segmenter, pa.array(texts))
    assert decode(segmenter.vocabulary, encoded).to_pylist() == texts
    for text, ids in zip(texts, encoded.to_pylist(), strict=True):
        assert "▁" in text or ids == library.encode(text)


def test_unigram_model_selects_highest_scoring_segmentation():
    rng = random.Random(3)
    words = ["".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(300)]
    pieces = sorted(
        {*"abc ", *(w[:4] for w in words[:40]), *(f" {w[:2]}" for w in words[:4])}
    )
    scores = {piece: -rng.uniform(1, 9) for piece in pieces}
    entries = [
        (piece.replace(" ", "▁"), score, NORMAL) for piece, score in scores.items()
    ]
    entries += [(f"<0x{value:02X}>", 0.0, BYTE) for value in range(256)]

    @cache
    def best_score(text):
        prefixes = filter(text.startswith, pieces)
        return max(
            (scores[piece] + best_score(text[len(piece) :]) for piece in prefixes),
            default=0,
        )

    encoded = encode(
        Segmenter(PieceVocabulary(entries, by_merges=False)), pa.array(words)
    )
    for word, ids in zip(words, encoded.to_pylist(), strict=True):
        assert "".join(pieces[token_id] for token_id in ids) == f" {word}"
        assert sum(scores[pieces[token_id]] for token_id in ids) == pytest.approx(
            best_score(f" {word}")
        )


def test_edge_case_and_duplicate_rows_round_trip_with_columns_preserved(
    spark, segmenter
):
    input_df = documents(spark, EDGE_CASE_TEXTS).withColumns(
        dict.fromkeys(["token_ids", "own"], lit("x"))
    )
    encoded_df = encode_documents(input_df.union(input_df), segmenter.vocabulary)
    decoded_df = decode_documents(encoded_df, segmenter.vocabulary)
    expected = [
        (doc_id, text or "", "x", True) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert values(decoded_df, "doc_id", "text", "own", "round_trip") == sorted(
        expected * 2
    )
    assert encode_documents(input_df.limit(0), segmenter.vocabulary).isEmpty()


def test_decode_skips_null_control_and_out_of_range_ids(segmenter, library):
    word_id = library.piece_to_id("▁the")
    lead_byte_id = library.piece_to_id("<0xC3>")
    encoded = pa.array(
        [None, [], [1, word_id, None, -5, 10**6, 2], [lead_byte_id]],
        pa.list_(pa.int32()),
    )
    expected = ["", "", "the", "\N{REPLACEMENT CHARACTER}"]
    assert decode(segmenter.vocabulary, encoded).to_pylist() == expected


def test_rejects_model_that_normalises_text(tmp_path):
    # Build a synthetic model by appending a setting that enables whitespace trimming.
    (tmp_path / MODEL).write_bytes(read_vocabulary(None, MODEL) + b"\x1a\x02\x20\x01")
    with pytest.raises(ValueError, match="normalise"):
        PieceVocabulary.load(str(tmp_path / MODEL))
