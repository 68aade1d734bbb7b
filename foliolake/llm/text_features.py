"""Vectorized extraction of language-agnostic, document-level text quality features."""

import string

import numpy as np
import pyarrow as pa

from foliolake.llm.batches import (
    lengths_to_offsets,
    lengths_to_group_ids,
    to_byte_buffer,
)
from foliolake.llm.words import Words

# Byte classes whose relative frequencies are features. Unlisted bytes are control characters.
_BYTE_KINDS = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t\r",
    "line_breaks": b"\n",
    "stops": b".?",
    "exclamations": b"!",
    "pauses": b",;:-'\"()",
    "layout_marks": b"|/\\<>[]{}=_~`^",
    "symbols": b"#$%&*+@",
    "non_ascii": bytes(range(0x80, 0x100)),
}
FEATURES = (
    *_BYTE_KINDS,
    "control_characters",
    "words",
    "word_length",
    "short_words",
    "long_words",
    "stutters",
    "repeated_words",
    "repeated_pairs",
    "repeated_phrases",
    "finished_lines",
)

_KIND_OF_BYTE = bytes(
    next(
        (i for i, members in enumerate(_BYTE_KINDS.values()) if byte in members),
        len(_BYTE_KINDS),
    )
    for byte in range(256)
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. Null or empty text yields all zeros."""
    texts = texts.cast(pa.string())
    data, offsets = to_byte_buffer(texts)
    sizes = np.diff(offsets)
    n_kinds = len(_BYTE_KINDS) + 1
    bin_indices = lengths_to_group_ids(sizes) * n_kinds + np.frombuffer(
        data.tobytes().translate(_KIND_OF_BYTE), np.uint8
    )
    kind_counts = np.bincount(bin_indices, minlength=len(texts) * n_kinds).reshape(
        -1, n_kinds
    )

    words = Words.of(texts)
    lengths = words.ends - words.starts
    is_adjacent_duplicate = (words.hashes == np.roll(words.hashes, -1)) & (
        words.remaining() > 1
    )
    duplicate_ngram_flags = (
        _flag_duplicate_hashes(words.grams(n), words.offsets) for n in (1, 2, 5)
    )
    word_features = (
        lengths,
        lengths <= 3,
        lengths > 20,
        is_adjacent_duplicate,
        *duplicate_ngram_flags,
    )

    is_line_end = np.roll(data, -1) == ord("\n")
    is_line_end[offsets[1:][sizes > 0] - 1] = True
    line_ends = np.flatnonzero(is_line_end)
    has_terminal_punctuation = np.isin(data[line_ends], list(b'.?"'))
    return np.column_stack(
        [
            kind_counts / np.maximum(sizes, 1)[:, None],
            words.counts,
            *(_segment_means(values, words.offsets) for values in word_features),
            _segment_means(
                has_terminal_punctuation, np.searchsorted(line_ends, offsets)
            ),
        ]
    ).astype(np.float32)


def _segment_means(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[offsets]) / np.maximum(
        np.diff(offsets), 1
    )


def _flag_duplicate_hashes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sort each text's hashes in place and flag duplicates after the first occurrence."""
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_duplicate = np.append(np.diff(hashes, prepend=hashes[:1]) == 0, False)
    is_duplicate[offsets] = False
    return is_duplicate[:-1]
