"""Vectorized tokenization of text batches, with word and n-gram hashing."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from foliolake.llm.batches import lengths_to_group_ids, to_byte_buffer

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: bytes) -> bytes:
    return (
        bytes(range(256))
        .lower()
        .translate(bytes.maketrans(separators, b" " * len(separators)))
    )


# Byte translation tables that lowercase A-Z and replace word separators with spaces.
WHITESPACE_SPLIT_TABLE = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_SPLIT_TABLE = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class Words:
    """A tokenized text batch in flat arrays. ``offsets`` holds each text's first word index."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, translation_table: bytes = WHITESPACE_SPLIT_TABLE
    ) -> "Words":
        """Apply ``translation_table`` to ``texts`` and split on spaces. Nulls yield no words."""
        raw_bytes, byte_offsets = to_byte_buffer(texts)
        # Append a space to each text as a delimiter, then pad the buffer for 8-byte reads.
        data = (
            np.insert(raw_bytes, byte_offsets[1:], ord(" "))
            .tobytes()
            .translate(translation_table)
            + b" " * 8
        )
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(data, np.uint8) != ord(" "), prepend=False)
        )
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        offsets = np.searchsorted(starts, byte_offsets + np.arange(len(byte_offsets)))
        return cls(data, starts, ends, offsets, _word_hashes(data, starts, ends))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.starts))

    def grams(self, size: int) -> np.ndarray:
        """Hash the n-gram of ``size`` words starting at each word, truncated at the end of its text."""
        ngram_hashes = self.hashes.copy()
        remaining = self.remaining()
        for step in range(1, min(size, len(ngram_hashes))):
            extended_hashes = mix64(ngram_hashes[:-step]) + self.hashes[step:]
            np.copyto(
                ngram_hashes[:-step], extended_hashes, where=remaining[:-step] > step
            )
        return mix64(ngram_hashes)

    def phrase(self, start: int, end: int) -> str:
        """Join the normalized words from ``start`` to ``end`` (exclusive) with single spaces."""
        return b" ".join(
            self.data[self.starts[start] : self.ends[end - 1]].split()
        ).decode()


def _word_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word by summing its 8-byte chunk hashes, salted by distance from the word's end."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(
        chunk_starts: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        chunks = (
            uint64_view[chunk_starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return mix64(chunks + remaining_bytes.astype(np.uint64) * GOLDEN_RATIO_64)

    hashes = hash_chunks(starts, ends - starts)
    long_word_ids = np.flatnonzero(ends - starts > 8)
    extra_chunks = (ends[long_word_ids] - starts[long_word_ids] - 1) // 8
    word_ids = long_word_ids[lengths_to_group_ids(extra_chunks)]
    chunk_indices = (
        np.arange(len(word_ids))
        - np.repeat(np.cumsum(extra_chunks) - extra_chunks, extra_chunks)
        + 1
    )
    chunk_starts = starts[word_ids] + 8 * chunk_indices
    np.add.at(
        hashes, word_ids, hash_chunks(chunk_starts, ends[word_ids] - chunk_starts)
    )
    return hashes
