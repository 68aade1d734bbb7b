"""A linear-chain conditional random field with two states, over named binary features.

Lafferty, McCallum and Pereira, "Conditional Random Fields", ICML 2001. Training maximises the
L2-regularised log-likelihood with Adam, computing expectations with the forward-backward algorithm
over all sequences at once. Decoding uses the Viterbi algorithm. Every sequence starts and ends in
state 0.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from foliolake.llm.batches import lengths_to_offsets, lengths_to_group_ids

_LEARNING_RATE = 0.1
# Adam's decay rates for the first and second moment estimates (beta1, beta2).
_DECAY_RATES = 0.9, 0.99


@dataclass(frozen=True)
class LinearChainCRF:
    """A two-state CRF, defined by feature weights for state 1 and a transition score matrix."""

    weights: dict[str, float]
    transitions: list[list[float]]

    def score(self, features: Iterable[str]) -> float:
        """Return the emission score for state 1. Features unseen in training contribute zero."""
        return sum(self.weights.get(feature, 0.0) for feature in features)

    def decode(self, scores: Iterable[float]) -> list[bool]:
        """Return the most likely state sequence for the emission scores. Ties go to state 0."""
        (stay_0, enter), (leave, stay_1) = self.transitions
        best_0, best_1, backpointers = 0.0, -np.inf, []
        for score in scores:
            to_0 = (best_0 + stay_0, best_1 + leave)
            to_1 = (best_0 + enter, best_1 + stay_1)
            backpointers.append((to_0[1] > to_0[0], to_1[1] > to_1[0]))
            best_0, best_1 = max(to_0), max(to_1) + score
        state, path = best_1 + leave > best_0 + stay_0, []
        for pointers in reversed(backpointers):
            path.append(state)
            state = pointers[int(state)]
        return path[::-1]


def fit_crf(
    sequences: Sequence[Sequence[Sequence[str]]],
    states: Sequence[Sequence[bool]],
    iterations: int = 120,
    l2_penalty: float = 1.0,
    max_features: int = 1 << 16,
) -> LinearChainCRF:
    """Train a CRF on labelled sequences, using the ``max_features`` most frequent features."""
    items = [features for sequence in sequences for features in sequence]
    feature_counts = Counter(feature for features in items for feature in features)
    vocab = {
        name: i for i, (name, _) in enumerate(feature_counts.most_common(max_features))
    }
    encoded_items = [
        [vocab[name] for name in features if name in vocab] for features in items
    ]
    item_ids = lengths_to_group_ids(
        np.array([len(features) for features in encoded_items], int)
    )
    feature_ids = np.array(
        [index for features in encoded_items for index in features], int
    )
    labels = np.array([state for path in states for state in path], float)
    lengths = np.array([len(path) for path in states if path], int)
    pair_counts = Counter(
        pair for path in states if path for pair in zip([0, *path], [*path, 0])
    )
    observed = np.array([pair_counts[a, b] for a in (0, 1) for b in (0, 1)])

    parameters, first_moment, second_moment = np.zeros((3, len(vocab) + 4))
    for iteration in range(1, iterations + 1 if items else 0):
        scores = np.bincount(item_ids, parameters[feature_ids], len(items))
        marginals, expected = compute_marginals(
            scores, lengths, parameters[-4:].reshape(2, 2)
        )
        feature_grad = np.bincount(
            feature_ids, (labels - marginals)[item_ids], len(vocab)
        )
        gradient = (
            np.append(feature_grad, observed - expected.ravel())
            - l2_penalty * parameters
        )
        first_moment += (1 - _DECAY_RATES[0]) * (gradient - first_moment)
        second_moment += (1 - _DECAY_RATES[1]) * (gradient**2 - second_moment)
        grad_rms = np.sqrt(second_moment / (1 - _DECAY_RATES[1] ** iteration)) + 1e-9
        parameters += (
            _LEARNING_RATE
            * first_moment
            / (1 - _DECAY_RATES[0] ** iteration)
            / grad_rms
        )
    weights = dict(zip(vocab, parameters[:-4].tolist(), strict=True))
    return LinearChainCRF(weights, parameters[-4:].reshape(2, 2).tolist())


def compute_marginals(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's marginal probability of state 1, and the expected transition counts.

    ``scores`` holds the concatenated emission scores of non-empty sequences with these ``lengths``.
    """
    offsets = lengths_to_offsets(lengths)
    firsts, lasts = offsets[:-1], offsets[1:] - 1
    emissions = np.column_stack([np.zeros(len(scores)), scores])
    forward, backward = np.empty((2, len(scores), 2))
    forward[firsts], backward[lasts] = (
        transitions[0] + emissions[firsts],
        transitions[:, 0],
    )
    for step in range(1, lengths.max()):
        idx = firsts[lengths > step] + step
        forward[idx] = _log_matmul(forward[idx - 1], transitions) + emissions[idx]
        idx = lasts[lengths > step] - step
        backward[idx] = _log_matmul(
            backward[idx + 1] + emissions[idx + 1], transitions.T
        )

    log_z = np.logaddexp(*(forward + backward).T)[:, None]
    marginals = np.exp(forward + backward - log_z)
    prev = np.roll(forward, 1, axis=0)
    prev[firsts] = 0, -np.inf
    pairwise = np.exp(
        prev[:, :, None] + transitions + (emissions + backward - log_z)[:, None, :]
    )
    expected = pairwise.sum(axis=0)
    expected[:, 0] += marginals[lasts].sum(axis=0)
    return marginals[:, 1], expected


def _log_matmul(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return np.logaddexp(rows[:, :1] + matrix[0], rows[:, 1:] + matrix[1])
