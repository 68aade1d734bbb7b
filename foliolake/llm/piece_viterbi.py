"""Vectorised Viterbi segmentation of words into subword pieces.

Words of equal length form the columns of a matrix and are processed together, one character per
step. Each step looks up the hashes of all substrings ending at that position in the vocabulary.
Every match extends the best path to its start, and the top-scoring edge becomes the backpointer.

In a unigram model, an edge's weight is its piece's score. BPE scores are merge ranks instead, so
the top-scoring path is not the BPE encoding. However, a sequence of pieces is a valid BPE encoding
if and only if every adjacent pair is the encoding of its own text (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). For BPE, an edge is therefore allowed only if it forms such a
compatible pair with the preceding backpointer. The one remaining path matches SentencePiece's ids.
"""

from collections.abc import Callable
from functools import lru_cache

import numpy as np

from foliolake.llm.batches import lengths_to_offsets
from foliolake.llm.piece_vocabulary import PieceVocabulary, extend_hashes
from foliolake.llm.words import GOLDEN_RATIO_64

_CACHE_BITS = 20
_WORDS_PER_BATCH = 8192
_LONG_WORD_THRESHOLD = 1024
_PIECES_PER_CHUNK = 16


class Segmenter:
    """Viterbi segmenter for one vocabulary, with a fixed-size cache of piece pair compatibility."""

    def __init__(self, vocabulary: PieceVocabulary) -> None:
        self.vocabulary = vocabulary
        self._memo: np.ndarray | None = None

    def segment(
        self, characters: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Segment the words delimited by ``offsets``, returning piece ids and per-word offsets."""
        piece_ending_at = np.full(len(characters), -1, np.int32)
        lengths = np.diff(offsets)
        is_long = (lengths > _LONG_WORD_THRESHOLD) & self.vocabulary.by_merges
        cached_search = lru_cache(1024)(self._best_path)
        for start, end in zip(offsets[:-1][is_long], offsets[1:][is_long], strict=True):
            piece_ending_at[start:end] = self._path_by_stretches(
                characters[start:end], cached_search
            )

        by_length = np.argsort(lengths, kind="stable")[: np.count_nonzero(~is_long)]
        for group in np.split(
            by_length, np.flatnonzero(np.diff(lengths[by_length])) + 1
        ):
            for batch_start in range(0, len(group), _WORDS_PER_BATCH):
                starts = offsets[group[batch_start : batch_start + _WORDS_PER_BATCH]]
                positions = np.arange(lengths[group[0]])[:, None] + starts
                piece_ending_at[positions] = self._best_paths(characters[positions])
        return self._spell(characters, offsets, piece_ending_at)

    def _path_by_stretches(
        self, word: np.ndarray, search: Callable[[bytes], np.ndarray]
    ) -> np.ndarray:
        """Compute a long word's BPE path in chunks, since such words are usually repetitive.

        Each chunk starts at a piece of the previous chunk. If it reproduces that piece, all
        adjacent pairs in the joined path are compatible. Otherwise, search the whole word.
        """
        path, start = np.full(len(word), -1), 0
        while True:
            end = start + _PIECES_PER_CHUNK * self.vocabulary.longest
            chunk_path = search(word[start:end].tobytes())
            piece_ends = np.flatnonzero(chunk_path >= 0)
            if start and chunk_path[piece_ends[0]] != path[start + piece_ends[0]]:
                return self._best_path(word.tobytes())
            path[start:end] = chunk_path
            if end >= len(word):
                return path
            start += piece_ends[len(piece_ends) * 3 // 4] + 1

    def _best_path(self, code_points: bytes) -> np.ndarray:
        return self._best_paths(np.frombuffer(code_points, np.uint32)[:, None])[:, 0]

    def _best_paths(self, words: np.ndarray) -> np.ndarray:
        """Return the best path's piece ending at each position of equal-length words, or -1."""
        vocabulary = self.vocabulary
        length, num_words = words.shape
        best_scores = np.zeros((length + 1, num_words))
        backpointers = np.full((length + 1, num_words), vocabulary.foreign)
        # Row r holds the hashes of the last r characters; row 0 represents the empty string.
        hashes = np.zeros((min(length, vocabulary.longest) + 1, num_words), np.uint64)
        for end in range(1, length + 1):
            max_piece_len = min(end, vocabulary.longest)
            hashes[1 : max_piece_len + 1] = extend_hashes(
                hashes[:max_piece_len], words[end - 1]
            )
            edges, pieces = vocabulary.find(hashes[1 : max_piece_len + 1].ravel())
            word_idx = edges % num_words
            origins = (end - 1) * num_words - edges + 2 * word_idx
            scores = best_scores.ravel()[origins] + vocabulary.scores[pieces]
            if vocabulary.by_merges:
                scores = np.where(
                    self._may_follow(backpointers.ravel()[origins], pieces),
                    scores,
                    -np.inf,
                )

            best_scores[end] = (
                best_scores[end - 1] + vocabulary.scores[vocabulary.foreign]
            )
            best_scores[end, edges[edges < num_words]] = -np.inf
            np.maximum.at(best_scores[end], word_idx, scores)
            best_edges = np.flatnonzero(scores == best_scores[end, word_idx])
            backpointers[end, word_idx[best_edges]] = pieces[best_edges]

        path = np.full((length, num_words), -1)
        word_idx = np.arange(num_words)
        end = np.full(num_words, length)
        while len(word_idx):
            path[end - 1, word_idx] = pieces = backpointers[end, word_idx]
            end = end - vocabulary.lengths[pieces]
            word_idx, end = word_idx[end > 0], end[end > 0]
        return path

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check pair compatibility. Cache entries are pair keys with the low bit set if allowed."""
        if self._memo is None:
            self._memo = np.full(1 << _CACHE_BITS, -2)
        pair_keys = left << 32 | right << 1
        slots = (
            pair_keys.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(64 - _CACHE_BITS)
        ).view(np.int64)
        results = self._memo[slots] ^ pair_keys
        cache_misses = np.flatnonzero(results >> 1)
        if len(cache_misses):
            unique_keys, inverse = np.unique(
                pair_keys[cache_misses], return_inverse=True
            )
            first = unique_keys >> 32
            second = (unique_keys & 0xFFFFFFFF) >> 1
            is_compatible = self.vocabulary.is_reachable[
                second
            ] & self.vocabulary.stay_apart(first, second)
            results[cache_misses] = is_compatible[inverse]
            self._memo[slots[cache_misses]] = (
                pair_keys[cache_misses] | results[cache_misses]
            )
        return results > 0

    def _spell(
        self, characters: np.ndarray, offsets: np.ndarray, piece_ending_at: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return piece ids and offsets, using UTF-8 byte fallback for unknown characters."""
        is_unknown = piece_ending_at == self.vocabulary.foreign
        unknown_chars = characters[is_unknown]
        counts = (piece_ending_at >= 0).astype(np.int64)
        counts[is_unknown] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], unknown_chars, "right"
        )
        ids = np.repeat(piece_ending_at, counts)
        fallback_bytes = np.frombuffer(
            unknown_chars.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids == self.vocabulary.foreign] = self.vocabulary.byte_ids[fallback_bytes]
        return ids, lengths_to_offsets(counts)[offsets]
