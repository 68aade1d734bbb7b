"""Array-backed SentencePiece vocabulary with vectorized substring lookups."""

import struct
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from foliolake.llm.vocabularies import read_vocabulary
from foliolake.llm.words import GOLDEN_RATIO_64

# SentencePiece's enum values for piece and model types, and its whitespace marker.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2
_SPACE_MARKER = "▁"

_PREFIX_BITS = 20
_PREFIX_SHIFT = np.uint64(64 - _PREFIX_BITS)


def extend_hashes(hashes: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    """Extend each polynomial string hash by one character. The empty string hashes to 0."""
    return (hashes + code_points + np.uint64(1)) * GOLDEN_RATIO_64


class PieceVocabulary:
    """Pieces with their scores and types, indexed by id. ``by_merges`` is true for a BPE model.

    The arrays have an extra entry at index ``foreign`` for out-of-vocabulary characters.
    """

    def __init__(
        self, entries: Sequence[tuple[str, float, int]], by_merges: bool
    ) -> None:
        kinds = [kind for _, _, kind in entries]
        byte_to_id = {
            int(entries[i][0][1:-1], 16): i
            for i, kind in enumerate(kinds)
            if kind == BYTE
        }
        if len(byte_to_id) != 256 or set(kinds) - {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError(
                "The model must have byte fallback, and no user-defined pieces"
            )
        texts = [
            text.replace(_SPACE_MARKER, " ") * (kind == NORMAL)
            for text, _, kind in entries
        ]
        surfaces = [text.encode() for text in texts]
        for value, i in byte_to_id.items():
            surfaces[i] = bytes([value])

        self.by_merges = by_merges
        self.foreign = len(entries)
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.byte_ids = np.array([byte_to_id[value] for value in range(256)], np.int32)
        self.lengths = np.array([*map(len, texts), 1])
        self.scores = np.array([*(score for _, score, _ in entries), 0.0])
        # Match SentencePiece: an unknown character scores 10 below the lowest-scoring piece.
        self.scores[self.foreign] = self.scores.min() - 10
        self.longest = int(self.lengths.max())
        self._index(texts)
        if by_merges:
            self._trace_merges(texts)

    @classmethod
    def load(cls, path: str | None = None) -> "PieceVocabulary":
        """Load a unigram or BPE model whose only normalization is adding a leading space."""
        entries = []
        trainer_spec = {}
        normalizer_spec = {}
        for field_number, value in _iter_protobuf_fields(
            read_vocabulary(path, "piece_bpe_32k.model")
        ):
            if field_number == 1:
                piece = dict(_iter_protobuf_fields(value))
                (score,) = struct.unpack("<f", piece.get(2, bytes(4)))
                entries.append((piece[1].decode(), score, piece.get(3, NORMAL)))
            elif field_number in (2, 3):
                (trainer_spec if field_number == 2 else normalizer_spec).update(
                    _iter_protobuf_fields(value)
                )
        has_rules, adds_space, trims_spaces = (
            normalizer_spec.get(n, n > 2) for n in (2, 3, 4)
        )
        if (
            has_rules
            or trims_spaces
            or not adds_space
            or trainer_spec.get(3, _UNIGRAM) > _BPE
        ):
            raise ValueError(
                "The model must be unigram or BPE, and must not normalise text"
            )
        return cls(entries, by_merges=trainer_spec.get(3) == _BPE)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and piece ids of the substring hashes found in the vocabulary.

        Keys are sorted, and a directory indexed by hash prefix gives the first position to probe.
        """
        positions = self._directory[(hashes >> _PREFIX_SHIFT).view(np.int64)]
        candidates = np.flatnonzero(positions >= 0)
        positions = positions[candidates].astype(np.int64)
        hashes = hashes[candidates]
        pending = np.flatnonzero(self._keys[positions] < hashes)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._keys[positions[pending]] < hashes[pending]]
        matches = np.flatnonzero(self._keys[positions] == hashes)
        return candidates[matches], self._ids[positions[matches]]

    def may_join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each character bigram may occur in a piece, with no false negatives."""
        return self._neighbours[_bigram_slot(left, right)]

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE encodes each pair's concatenated text as the same two pieces.

        Replays both pieces' merges in score order, checking at each step that no merge across the
        boundary takes priority. Ties go to the leftmost merge.
        """
        is_separate = np.ones(len(left), bool)
        pairs = np.flatnonzero((left != self.foreign) & (right != self.foreign))
        left_step = left[pairs] * self.longest
        right_step = right[pairs] * self.longest
        while len(pairs):
            left_part = self._last_part[left_step]
            right_part = self._first_part[right_step]
            merged_hashes = (
                self._hashes[left_part] * self._powers[self.lengths[right_part]]
                + self._hashes[right_part]
            )
            indices, ids = self.find(merged_hashes)
            boundary_score = np.full(len(pairs), -np.inf)
            boundary_score[indices] = self.scores[ids]
            left_score = self._next_merge[left_step]
            right_score = self._next_merge[right_step]
            is_merged = (boundary_score > left_score) & (boundary_score >= right_score)
            is_separate[pairs[is_merged]] = False
            is_active = ~is_merged & (np.maximum(left_score, right_score) > -np.inf)
            left_step = left_step + (left_score >= right_score)
            right_step = right_step + (left_score < right_score)
            pairs = pairs[is_active]
            left_step = left_step[is_active]
            right_step = right_step[is_active]
        return is_separate

    def _index(self, texts: list[str]) -> None:
        padded = "".join(text.ljust(self.longest, "\0") for text in texts)
        code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).reshape(
            len(texts), -1
        )
        self._hashes = np.zeros(len(texts), np.uint64)
        self._neighbours = np.zeros(1 << _PREFIX_BITS, bool)
        for i in range(self.longest):
            rows = np.flatnonzero(self.lengths[:-1] > i)
            self._hashes[rows] = extend_hashes(self._hashes[rows], code_points[rows, i])
            if i:
                self._neighbours[
                    _bigram_slot(code_points[rows, i - 1], code_points[rows, i])
                ] = 1
        self._powers = GOLDEN_RATIO_64 ** np.arange(self.longest + 1, dtype=np.uint64)

        ids = np.flatnonzero(self.lengths[:-1])
        self._ids = ids[np.argsort(self._hashes[ids])]
        self._keys = np.append(self._hashes[self._ids], np.uint64(2**64 - 1))
        prefixes, first_indices = np.unique(
            self._keys[:-1] >> _PREFIX_SHIFT, return_index=True
        )
        self._directory = np.full(1 << _PREFIX_BITS, -1, np.int32)
        self._directory[prefixes] = first_indices

    def _trace_merges(self, texts: list[str]) -> None:
        """Record each piece's first part, last part and next merge score at every BPE step."""
        piece_to_id = {text: i for i, text in enumerate(texts) if text}
        piece_to_score = {
            text: float(self.scores[i]) for text, i in piece_to_id.items()
        }
        size = len(texts) * self.longest
        self._first_part, self._last_part = np.zeros((2, size), np.int32)
        self._next_merge = np.full(size, -np.inf, np.float32)
        self.is_reachable = np.ones(len(texts) + 1, bool)
        for text, i in piece_to_id.items():
            parts = list(text)
            if not all(part in piece_to_id for part in parts):
                raise ValueError(
                    f"The piece {text!r} has a character that is no piece itself"
                )
            for step in range(i * self.longest, i * self.longest + len(text)):
                self._first_part[step], self._last_part[step] = (
                    piece_to_id[parts[0]],
                    piece_to_id[parts[-1]],
                )
                merge_scores = [
                    piece_to_score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])
                ]
                if (best_score := max(merge_scores, default=-np.inf)) == -np.inf:
                    break
                pos = merge_scores.index(best_score)
                parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
                self._next_merge[step] = best_score
            self.is_reachable[i] = len(parts) == 1


def _bigram_slot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    multiplier = np.uint32(GOLDEN_RATIO_64 >> np.uint64(32))
    return (left * multiplier + right) * multiplier >> np.uint32(32 - _PREFIX_BITS)


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs from a protobuf message, the model file format."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else (4 if tag & 7 == 5 else 8, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
