"""The forward-backward algorithm over all segmentations of words into subword pieces."""

from base64 import b64decode
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd

from playmart.llm.arrays import lengths_to_offsets, run_offsets


class Vocabulary:
    """A trie of subword byte strings with vectorised lookup. Must include all 256 single bytes."""

    def __init__(self, pieces: list[bytes]) -> None:
        if sum(len(piece) == 1 for piece in set(pieces)) < 256:
            raise ValueError("a vocabulary must hold every single byte")
        nodes = {b"": -1}
        for piece in pieces:
            for length in range(1, len(piece) + 1):
                nodes.setdefault(piece[:length], len(nodes) - 1)
        self.size = len(pieces)
        self._steps = pd.Index(
            [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in nodes if prefix]
        )
        self._piece_at = np.full(len(self._steps), -1)
        self._piece_at[[nodes[piece] for piece in pieces]] = range(len(pieces))

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Return the start, end and piece id of every match that lies within a single word."""
        word_ends = np.repeat(offsets[1:], np.diff(offsets))
        starts = np.arange(len(data))
        nodes = np.full(len(data), -1)
        length = 0
        results = []
        while len(starts):
            nodes = self._steps.get_indexer(nodes << 8 | data[starts + length])
            length += 1
            prefix_idx = np.flatnonzero(nodes >= 0)
            starts = starts[prefix_idx]
            nodes = nodes[prefix_idx]
            piece_ids = self._piece_at[nodes]
            match_idx = np.flatnonzero(piece_ids >= 0)
            results.append(
                (starts[match_idx], starts[match_idx] + length, piece_ids[match_idx])
            )
            extendable_idx = np.flatnonzero(starts + length < word_ends[starts])
            starts = starts[extendable_idx]
            nodes = nodes[extendable_idx]
        return [np.concatenate(column) for column in zip(*results)]


@lru_cache(maxsize=1)
def vocabulary(path: str) -> Vocabulary:
    """Load a vocabulary from a rank file, where each line starts with a Base64-encoded piece."""
    with open(path, "rb") as rank_file:
        pieces = [b64decode(line.split()[0]) for line in rank_file]
    return Vocabulary([piece for piece in pieces if piece])


class Lattice:
    """Segmentation lattice for non-empty words, with a node per byte offset and an edge per piece.

    Nodes are ordered by offset first, so each forward or backward step advances all words at once.
    """

    def __init__(
        self, vocab: Vocabulary, data: np.ndarray, offsets: np.ndarray
    ) -> None:
        lengths = np.diff(offsets)
        ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        self._levels = lengths_to_offsets(np.cumsum(np.bincount(lengths)[::-1])[::-1])
        starts, ends, self.pieces = vocab.matches(data, offsets)
        self.words = np.repeat(np.arange(len(lengths)), lengths)[starts]
        word_starts = offsets[self.words]
        word_ranks = ranks[self.words]
        self._sources = self._levels[starts - word_starts] + word_ranks
        self._targets = self._levels[ends - word_starts] + word_ranks
        self._finals = self._levels[lengths] + ranks

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Run the forward algorithm. The input has one row per edge, the output one per word."""
        return self._sweep(log_probabilities, forward=True)[self._finals]

    def edge_posteriors(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each edge is part of its word's segmentation."""
        log_alpha, log_beta = (
            self._sweep(log_probabilities, forward) for forward in (True, False)
        )
        log_joint = (
            log_alpha[self._sources] + log_probabilities + log_beta[self._targets]
        )
        return np.exp(log_joint - log_alpha[self._finals][self.words])

    def _sweep(self, weights: np.ndarray, forward: bool) -> np.ndarray:
        sources, targets = (self._sources, self._targets)[:: 1 if forward else -1]
        order = np.argsort(targets)
        sources = sources[order]
        targets = targets[order]
        weights = weights.take(order, 0)
        runs = run_offsets(targets)
        targets = targets[runs[:-1]]
        level_ranges = list(
            pairwise(np.unique(np.searchsorted(targets, self._levels)).tolist())
        )
        log_sums = np.zeros((self._levels[-1], *weights.shape[1:]))
        for start, stop in level_ranges if forward else reversed(level_ranges):
            edges = slice(runs[start], runs[stop])
            terms = log_sums.take(sources[edges], 0) + weights[edges]
            log_sums[targets[start:stop]] = np.logaddexp.reduceat(
                terms, runs[start:stop] - edges.start
            )
        return log_sums
