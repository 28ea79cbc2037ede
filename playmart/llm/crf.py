"""A linear-chain conditional random field (CRF) for BIO tagging with hashed features.

Based on Lafferty, McCallum and Pereira, "Conditional random fields" (2001).
"""

from dataclasses import dataclass

import numpy as np

from playmart.llm.arrays import run_offsets

OUTSIDE, BEGIN, INSIDE = range(3)
FEATURE_BITS = 18

_WINDOWS_PER_STEP = 128
_LEARNING_RATE = 0.3
_SHRINKAGE = 0.002


@dataclass(frozen=True)
class ChainModel:
    """CRF emission and transition weights. Sequences start and end in the ``OUTSIDE`` state."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fitted(
        cls, features: np.ndarray, tags: np.ndarray, epochs: int = 5
    ) -> "ChainModel":
        """Fit a model by maximising the likelihood of ``tags[window, token]`` with Adagrad.

        ``features[window, token]`` holds the token's feature IDs.
        """
        feature_ids, dense_ids = np.unique(features, return_inverse=True)
        params = np.zeros((len(feature_ids) + 3, 3))
        weights = params[:-3]
        transitions = params[-3:]
        grad_sq_sum = np.ones_like(params)
        rng = np.random.default_rng(0)
        for _ in range(epochs):
            order = rng.permutation(len(tags))
            for start in range(0, len(order), _WINDOWS_PER_STEP):
                batch = order[start : start + _WINDOWS_PER_STEP]
                gradient = _compute_gradient(
                    weights, transitions, dense_ids[batch], tags[batch]
                )
                gradient -= _SHRINKAGE * params
                grad_sq_sum += gradient**2
                params += _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
        weight_table = np.zeros((1 << FEATURE_BITS, 3), np.float32)
        weight_table[feature_ids] = weights
        return cls(weight_table, transitions.astype(np.float32))

    def decode(
        self, features: list[np.ndarray], sequence_ids: np.ndarray
    ) -> np.ndarray:
        """Predict tags. Each feature array and ``sequence_ids`` must have one entry per token."""
        scores = np.zeros((len(sequence_ids), 3), np.float32)
        for feature in features:
            scores += self.weights.take(feature, 0)
        return viterbi(scores, self.transitions, sequence_ids)


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, sequence_ids: np.ndarray
) -> np.ndarray:
    """Return the tags maximising each sequence's total of ``scores[token, tag]`` and transitions.

    If a token's score favours ``OUTSIDE`` by more than any transitions could offset, it is tagged
    ``OUTSIDE`` on the best path. Pruning these tokens leaves short undecided segments, which are
    decoded together as one vectorised batch.
    """
    gain_in = (transitions - transitions[:, [OUTSIDE]]).max(axis=0)
    gain_out = (transitions - transitions[OUTSIDE]).max(axis=1)
    viable = [
        scores[:, t] + (gain_in + gain_out)[t] > scores[:, OUTSIDE]
        for t in (BEGIN, INSIDE)
    ]
    undecided = np.flatnonzero(viable[0] | viable[1])
    runs = run_offsets(undecided - np.arange(len(undecided)), sequence_ids[undecided])
    longest_first = np.argsort(-np.diff(runs), kind="stable")
    starts = undecided[runs[longest_first]]
    lengths = np.diff(runs)[longest_first]
    active_counts = np.searchsorted(
        -lengths, -np.arange(lengths.max(initial=0))
    ).tolist()

    best = np.full((len(starts), 3), -np.inf)
    backpointers = []
    best[:, OUTSIDE] = 0
    for step, n_active in enumerate(active_counts):
        candidates = best[:n_active, :, None] + transitions
        backpointers.append(candidates.argmax(axis=1))
        best[:n_active] = candidates.max(axis=1) + scores[starts[:n_active] + step]

    tags = np.zeros(len(scores), np.int8)
    states = (best + transitions[:, OUTSIDE]).argmax(axis=1)
    for step, n_active in reversed(list(enumerate(active_counts))):
        tags[starts[:n_active] + step] = states[:n_active]
        states[:n_active] = backpointers[step][np.arange(n_active), states[:n_active]]
    return tags


def _compute_gradient(
    weights: np.ndarray, transitions: np.ndarray, features: np.ndarray, tags: np.ndarray
) -> np.ndarray:
    """Compute the log-likelihood gradient (observed minus expected counts) by forward-backward.

    The result stacks the rows for ``weights`` above those for ``transitions``.
    """
    scores = weights[features].sum(axis=2)
    emissions, trans = np.exp(scores - scores.max(axis=2, keepdims=True)), np.exp(
        transitions
    )
    padding = np.tile(np.eye(3)[OUTSIDE], (len(tags), 1, 1))
    emissions, observed = (
        np.hstack([padding, x, padding]) for x in (emissions, np.eye(3)[tags])
    )
    alpha, beta = emissions.copy(), emissions.copy()
    for step in range(1, emissions.shape[1]):
        alpha[:, step] = _normalise(alpha[:, step - 1] @ trans * emissions[:, step], 1)
        beta[:, ~step] = _normalise(beta[:, -step] @ trans.T * emissions[:, ~step], 1)

    expected = _normalise(alpha[:, :-1, :, None] * trans * beta[:, 1:, None, :], (2, 3))
    residual = observed[:, :-1, :, None] * observed[:, 1:, None, :] - expected
    by_token = np.repeat(
        residual[:, 1:].sum(axis=3).reshape(-1, 3), features.shape[2], axis=0
    )
    by_feature = [
        np.bincount(features.ravel(), column, len(weights)) for column in by_token.T
    ]
    return np.vstack([np.stack(by_feature, axis=1), residual.sum(axis=(0, 1))])


def _normalise(values: np.ndarray, axis: int | tuple) -> np.ndarray:
    return values / values.sum(axis=axis, keepdims=True)
