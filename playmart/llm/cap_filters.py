"""Locality-sensitive filters: spherical caps around the codewords of random product codes.

Based on Becker, Ducas, Gama and Laarhoven, "New directions in nearest neighbor searching with
applications to lattice sieving" (2016). Each codeword combines one vector from each of three
subcodes, so the few codewords near a vector can be found without an exhaustive search.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from playmart.llm.arrays import lengths_to_offsets
from playmart.llm.vectors import l2_normalize_rows

_BLOCKS = 3
_MIN_DIMENSION = 48
_FILTERS_PER_VECTOR = 3
_DIRECTIONS_PER_VECTOR = 32
_TRIAL_PAIRS = 2000
_SCORES_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class CapFilters:
    """Spherical cap filters from ``codes`` product codes, each with ``parts ** 3`` codewords.

    A vector passes a filter if its cosine similarity to the codeword is at least ``height``.
    """

    dimension: int
    parts: int
    height: float
    codes: int
    seed: int

    @classmethod
    def designed_for(
        cls,
        n_vectors: int,
        dimension: int,
        cosine: float,
        miss_rate: float,
        seed: int = 0,
    ) -> "CapFilters":
        """Build filters that miss a pair at similarity ``cosine`` with probability ``miss_rate``.

        The number of codewords grows with ``n_vectors``, so caps stay sparse and unrelated vectors
        rarely collide. Each code is randomly rotated, so its collision probability depends only on
        the angle between two vectors and is estimated from random pairs.
        """
        dimension = _BLOCKS * math.ceil(max(dimension, _MIN_DIMENSION) / _BLOCKS)
        subcode_size = math.ceil(
            (_DIRECTIONS_PER_VECTOR * max(n_vectors, 100)) ** (1 / _BLOCKS)
        )
        height = _cap_height(_FILTERS_PER_VECTOR / subcode_size**_BLOCKS, dimension)
        single_code = cls(dimension, subcode_size, height, codes=1, seed=seed)
        recall = min(single_code._catch_rate(cosine), 0.5)
        if recall < 0.01:
            raise ValueError(
                f"a cosine of {cosine} is too low for filters over {n_vectors} vectors"
            )
        return replace(
            single_code, codes=math.ceil(math.log(miss_rate) / math.log1p(-recall))
        )

    def passed(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted IDs of the filters each vector passes, as flat values and offsets."""
        rows, filter_ids = [], []
        batch_size = max(1, _SCORES_PER_BATCH // self.parts)
        for code in range(self.codes):
            subcodes = self.part_lists(code).transpose(0, 2, 1).astype(np.float32)
            for start in range(0, len(unit_vectors), batch_size):
                scores = (
                    unit_vectors[start : start + batch_size].astype(np.float32)
                    @ subcodes
                )
                batch_rows, codewords = _list_decode(scores, self.height)
                rows.append(start + batch_rows)
                filter_ids.append(code * self.parts**_BLOCKS + codewords)
        rows = np.concatenate(rows)
        filter_ids = np.concatenate(filter_ids)
        counts = np.bincount(rows, minlength=len(unit_vectors))
        return filter_ids[np.argsort(rows, kind="stable")], lengths_to_offsets(counts)

    def part_lists(self, code: int) -> np.ndarray:
        """Generate three orthogonal subcodes; one vector from each sums to a unit codeword."""
        rng = np.random.default_rng([self.seed, 1, code])
        rotation, _ = np.linalg.qr(rng.normal(size=(self.dimension, self.dimension)))
        subcodes = l2_normalize_rows(
            rng.normal(size=(_BLOCKS, self.parts, self.dimension // _BLOCKS))
        )
        return (
            subcodes
            @ rotation.reshape(_BLOCKS, -1, self.dimension)
            / math.sqrt(_BLOCKS)
        )

    def _catch_rate(self, cosine: float) -> float:
        rng = np.random.default_rng([self.seed, 2])
        base, ortho = l2_normalize_rows(
            rng.normal(size=(2, _TRIAL_PAIRS, self.dimension))
        )
        ortho = l2_normalize_rows(
            ortho - base * (base * ortho).sum(axis=1, keepdims=True)
        )
        keys = []
        for unit_vectors in (base, cosine * base + math.sqrt(1 - cosine**2) * ortho):
            filters, offsets = self.passed(unit_vectors)
            keys.append(
                filters * _TRIAL_PAIRS
                + np.repeat(range(_TRIAL_PAIRS), np.diff(offsets))
            )
        return len(np.unique(np.intersect1d(*keys) % _TRIAL_PAIRS)) / _TRIAL_PAIRS


def _list_decode(scores: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and codewords whose subcode scores sum to at least ``threshold``.

    A codeword prefix is pruned if even the best remaining scores cannot reach the threshold.
    """
    max_scores = scores.max(axis=2)
    rows = np.arange(scores.shape[1])
    codewords = np.zeros_like(rows)
    partial_sums = np.zeros(len(rows), np.float32)
    for block, block_scores in enumerate(scores):
        min_required = (
            threshold - max_scores[block + 1 :].sum(axis=0)[rows] - partial_sums
        )
        prefix_idx, entry_idx = np.nonzero(block_scores[rows] >= min_required[:, None])
        rows = rows[prefix_idx]
        codewords = codewords[prefix_idx] * scores.shape[2] + entry_idx
        partial_sums = partial_sums[prefix_idx] + block_scores[rows, entry_idx]
    return rows, codewords


def _cap_height(area_fraction: float, dimension: int) -> float:
    """Return the cosine threshold of a cap covering ``area_fraction`` of the unit sphere."""
    cosines = np.linspace(1, -1, 200_001)
    area = np.cumsum((1 - cosines**2) ** ((dimension - 3) / 2))
    return float(cosines[np.searchsorted(area, area_fraction * area[-1])])
