"""Encode documents as SentencePiece token ids and decode them, without a shuffle.

Ids match the SentencePiece library, with one exception that makes decoding lossless: a literal
U+2581 is encoded with byte fallback, whereas the library treats it as a space.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from foliolake.llm.batches import (
    with_arrow_columns,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_byte_buffer,
)
from foliolake.llm.piece_viterbi import Segmenter
from foliolake.llm.piece_vocabulary import PieceVocabulary

ENCODED_SCHEMA = {
    "n_tokens": "bigint",
    "token_ids": "array<int>",
    "round_trip": "boolean",
}

# Each distinct word is segmented once per slice, so larger slices repeat less work.
_SLICE_BYTES = 1 << 22


def encode_documents(documents: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Tokenize the full ``text`` and replace it with the ``ENCODED_SCHEMA`` columns.

    Other columns pass through. No BOS or EOS tokens are added, and null or empty text yields no
    ids. ``round_trip`` indicates whether the ids decode to the input, treating null as empty.
    """
    segmenter = Segmenter(vocabulary)

    def encode_and_verify(texts: pa.Array) -> list[pa.Array]:
        texts = texts.cast(pa.string()).fill_null("")
        ids = encode(segmenter, texts)
        return [ids.value_lengths(), ids, pc.equal(decode(vocabulary, ids), texts)]

    return with_arrow_columns(
        documents, "text", encode_and_verify, ENCODED_SCHEMA, slice_bytes=_SLICE_BYTES
    )


def decode_documents(encoded: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Replace ``token_ids`` with the decoded ``text``; other columns pass through.

    A null list decodes to an empty string. Null, control and out-of-vocabulary ids are skipped,
    and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    decode_ids = partial(decode, vocabulary)
    return with_arrow_columns(
        encoded, "token_ids", lambda ids: [decode_ids(ids)], {"text": "string"}
    )


def encode(segmenter: Segmenter, texts: pa.Array) -> pa.ListArray:
    """Encode texts as token ids, first splitting into words at boundaries no piece can span."""
    prefixed_texts = [f" {text}" if text else "" for text in texts.to_pylist()]
    text_offsets = lengths_to_offsets(np.array([len(text) for text in prefixed_texts]))
    code_points = np.frombuffer("".join(prefixed_texts).encode("utf-32-le"), np.uint32)
    is_boundary = np.ones(len(code_points) + 1, bool)
    is_boundary[1:-1] = ~segmenter.vocabulary.may_join(
        code_points[:-1], code_points[1:]
    )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)

    words = to_binary_array(code_points, word_offsets).dictionary_encode()
    dictionary_bytes, offsets = to_byte_buffer(words.dictionary)
    ids, offsets = segmenter.segment(dictionary_bytes.view(np.uint32), offsets // 4)
    word_indices = words.indices.to_numpy()
    token_counts = np.diff(offsets)[word_indices]
    list_offsets = lengths_to_offsets(token_counts)[
        np.searchsorted(word_offsets, text_offsets)
    ]
    return to_list_array(
        ids[concat_ranges(offsets[word_indices], token_counts)], list_offsets
    )


def decode(vocabulary: PieceVocabulary, encoded: pa.Array) -> pa.Array:
    """Decode lists of token ids to text, stripping the leading space added during encoding."""
    ids = encoded.flatten().fill_null(-1).to_numpy()
    is_unknown = (ids < 0) | (ids >= vocabulary.foreign)
    data, offsets = to_byte_buffer(
        vocabulary.surfaces.take(pa.array(ids, mask=is_unknown))
    )
    text_offsets = offsets[
        lengths_to_offsets(encoded.value_lengths().fill_null(0).to_numpy())
    ]
    texts = to_binary_array(data, text_offsets).to_pylist()
    return pa.array(
        [text.removeprefix(b" ").decode(errors="replace") for text in texts], "string"
    )
