"""A linear-chain conditional random field (Lafferty et al., 2001) for tagging rare spans, batched with NumPy.

Label 0 is the background label and the start and end state of every sequence. Each token is encoded as a type id that
identifies a set of features. A token's emission score for a label sums the weights of its own and neighbouring features.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from stocktide.llm.words import runs

OFFSETS = (-2, -1, 0, 1, 2)
PADDING_FEATURE = "beyond the sequence"
SEQUENCE_BATCH_SIZE = 20_000


@dataclass(frozen=True)
class Sequences:
    """A batch of concatenated token sequences."""

    features: Sequence[Sequence[str]]
    """The features of each token type."""
    kinds: np.ndarray
    lengths: np.ndarray

    def neighbours(self) -> list[np.ndarray]:
        """Return the type id at each of the ``OFFSETS`` from every token. An extra type pads the sequence ends."""
        padding = max(OFFSETS)
        positions = np.arange(len(self.kinds)) + padding * np.repeat(
            np.arange(1, len(self.lengths) + 1), self.lengths
        )
        padded = np.full(
            len(self.kinds) + padding * (len(self.lengths) + 1),
            len(self.features),
            np.int32,
        )
        padded[positions] = self.kinds
        return [padded[positions + offset] for offset in OFFSETS]

    def indicators(self, feature_index: dict[str, int]) -> np.ndarray:
        """Return a multi-hot matrix of known features, with one row per token type, including the padding type."""
        matrix = np.zeros((len(self.features) + 1, len(feature_index)))
        for type_id, features in enumerate([*self.features, [PADDING_FEATURE]]):
            matrix[
                type_id,
                [
                    feature_index[feature]
                    for feature in features
                    if feature in feature_index
                ],
            ] = 1
        return matrix


@dataclass(frozen=True)
class Crf:
    """The weights of a fitted model."""

    columns: dict[str, int]
    weights: np.ndarray
    """Emission weights, indexed by (offset, feature, label)."""
    transitions: np.ndarray
    """Transition weights, indexed by (label, next label)."""

    @classmethod
    def fit(
        cls,
        batch: Sequences,
        labels: np.ndarray,
        n_labels: int,
        l2: float = 0.1,
        iterations: int = 80,
    ) -> "Crf":
        """Maximise the L2-regularised log-likelihood of the token ``labels`` with Adam."""
        feature_index = {
            feature: i
            for i, feature in enumerate(
                sorted({PADDING_FEATURE}.union(*batch.features))
            )
        }
        crf = cls(
            feature_index,
            np.zeros((len(OFFSETS), len(feature_index), n_labels)),
            np.zeros((n_labels, n_labels)),
        )
        indicators = batch.indicators(feature_index)
        neighbours = batch.neighbours()
        padded_labels = np.insert(
            labels, np.cumsum(batch.lengths[batch.lengths > 0]), 0
        )
        observed = np.zeros_like(crf.transitions)
        np.add.at(observed, (np.roll(padded_labels, 1), padded_labels), 1)
        optimisers = _AdamOptimizer(crf.weights), _AdamOptimizer(crf.transitions)
        for _ in range(iterations):
            residuals, expected = forward_backward(
                crf._scores(indicators, neighbours), batch.lengths, crf.transitions
            )
            residuals[np.arange(len(labels)), labels] -= 1
            type_grads = [
                [np.bincount(ids, column, len(indicators)) for column in residuals.T]
                for ids in neighbours
            ]
            optimisers[0].step(
                (np.array(type_grads) @ indicators).transpose(0, 2, 1)
                + l2 * crf.weights
            )
            optimisers[1].step(expected - observed + l2 * crf.transitions)
        return crf

    def tag(self, batch: Sequences) -> np.ndarray:
        """Return each token's label on the highest-scoring path through its sequence."""
        scores = self._scores(batch.indicators(self.columns), batch.neighbours())
        return decode_best_paths(scores, batch.lengths, self.transitions)

    def _scores(
        self, indicators: np.ndarray, neighbours: Sequence[np.ndarray]
    ) -> np.ndarray:
        scores = np.zeros((len(neighbours[0]), len(self.transitions)))
        for type_scores, type_ids in zip(indicators @ self.weights, neighbours):
            scores += type_scores.take(type_ids, axis=0)
        return scores


def decode_best_paths(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Viterbi-decode token labels from per-label emission ``scores``.

    If the background label wins by a margin that no two transitions could offset, the best path must pass through it.
    The spans between such tokens are decoded independently, which is exact and lets a long text be decoded as a batch.
    """
    required_margin = (transitions - transitions[:, :1]).max(axis=0) + (
        transitions - transitions[0]
    ).max(axis=1)
    ambiguous = (scores[:, 1:] + required_margin[1:] >= scores[:, :1]).any(axis=1)
    continues_span = np.append(False, ambiguous)
    continues_span[np.cumsum(lengths)] = False
    is_start = ambiguous & ~continues_span[:-1]
    starts = np.flatnonzero(is_start)
    sizes = np.diff(np.flatnonzero(is_start[ambiguous]), append=ambiguous.sum())
    labels = np.zeros(len(scores), np.int8)
    for batch_start in range(0, len(starts), SEQUENCE_BATCH_SIZE):
        batch_slice = slice(batch_start, batch_start + SEQUENCE_BATCH_SIZE)
        tokens = runs(starts[batch_slice], sizes[batch_slice])
        labels[tokens] = _viterbi(scores[tokens], sizes[batch_slice], transitions)
    return labels


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token label marginals and expected transition counts with the forward-backward algorithm."""
    steps = _steps(lengths)
    unary = np.exp(scores - scores.max(axis=1, keepdims=True))
    pairwise = np.exp(transitions)
    prev_alpha = np.zeros_like(unary)
    alpha = np.empty_like(unary)
    prev_alpha[:, 0] = 1
    for step, tokens in enumerate(steps):
        if step:
            prev_alpha[tokens] = alpha[tokens - 1]
        alpha[tokens] = _normalise_rows(prev_alpha[tokens] @ pairwise * unary[tokens])
    beta = np.tile(pairwise[:, 0], (len(scores), 1))
    for tokens in reversed(steps[1:]):
        beta[tokens - 1] = _normalise_rows((beta[tokens] * unary[tokens]) @ pairwise.T)
    marginals = _normalise_rows(alpha * beta)
    weighted = beta * unary
    expected = pairwise * (
        prev_alpha.T
        @ (weighted / (prev_alpha @ pairwise * weighted).sum(axis=1, keepdims=True))
    )
    expected[:, 0] += marginals[np.cumsum(lengths[lengths > 0]) - 1].sum(axis=0)
    return marginals, expected


def _viterbi(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    steps = _steps(lengths)
    best_scores = scores + transitions[0]
    backpointers = np.zeros(scores.shape, np.int8)
    for tokens in steps[1:]:
        path_scores = best_scores[tokens - 1, None, :] + transitions.T
        best_scores[tokens], backpointers[tokens] = scores[tokens] + path_scores.max(
            axis=2
        ), path_scores.argmax(axis=2)
    labels = (best_scores + transitions[:, 0]).argmax(axis=1)
    for tokens in reversed(steps[1:]):
        labels[tokens - 1] = backpointers[tokens, labels[tokens]]
    return labels


def _steps(lengths: np.ndarray) -> list[np.ndarray]:
    """Return the token indices at each time step, across all sequences that are long enough."""
    longest_first = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[longest_first]
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    return [starts[:count] + step for step, count in enumerate(active_counts)]


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)


class _AdamOptimizer:
    """Adam optimiser that updates a parameter array in place."""

    def __init__(self, parameters: np.ndarray, learning_rate: float = 0.2):
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = 0
        self._mean = 0.0
        self._square = 0.0

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean, self._square = (
            0.8 * self._mean + 0.2 * gradient,
            0.99 * self._square + 0.01 * gradient**2,
        )
        scale = np.sqrt(self._square / (1 - 0.99**self._steps)) + 1e-8
        self._parameters -= self._rate * self._mean / (1 - 0.8**self._steps) / scale
