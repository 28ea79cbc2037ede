"""A covering code whose codewords (anchors) serve as join keys for similar fingerprints.

The code is the direct sum of two binary Golay codes over the low 46 bits of a fingerprint. The
Golay code is perfect: every 23-bit value is within Hamming distance 3 of exactly one of its 4096
codewords. Each fingerprint therefore has one nearest anchor out of 2**24, within the covering
radius of 3 + 3. A fingerprint that differs from it in ``d`` bits is within that radius plus ``d``
of the same anchor, with ``d`` split across the two halves.
"""

from functools import cache

import numpy as np

from playmart.llm.arrays import lengths_to_offsets, concat_ranges

ANCHOR_BITS = 24

# Generator polynomial and covering radius of the binary Golay code.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
_COVERING_RADIUS = 3
_MESSAGE_BITS, _CHECK_BITS = 12, 11


def find_nearest_anchors(fingerprints: np.ndarray) -> np.ndarray:
    """Return the unique nearest anchor for each fingerprint."""
    return find_anchors_within(fingerprints, 0)[1]


def find_anchors_within(
    fingerprints: np.ndarray, slack: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and the anchors within the covering radius plus ``slack`` bits."""
    xor_masks, excess, starts, counts = _build_neighbour_tables(slack)
    low, low_syndrome = _decode(fingerprints)
    high, high_syndrome = _decode(fingerprints >> _MESSAGE_BITS + _CHECK_BITS)

    n_low = counts[low_syndrome, slack]
    rows = np.repeat(np.arange(len(fingerprints)), n_low)
    low_idx = concat_ranges(starts[low_syndrome], n_low)
    n_high = counts[high_syndrome[rows], slack - excess[low_idx]]
    high_idx = concat_ranges(starts[high_syndrome[rows]], n_high)
    anchors = np.repeat(
        (low[rows] ^ xor_masks[low_idx]) << _MESSAGE_BITS | high[rows], n_high
    )
    return np.repeat(rows, n_high), anchors ^ xor_masks[high_idx]


def _decode(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the message bits and syndrome of the low 23 bits."""
    message = bits >> _CHECK_BITS & (1 << _MESSAGE_BITS) - 1
    return message, (bits & (1 << _CHECK_BITS) - 1) ^ _compute_check_bits()[message]


@cache
def _compute_check_bits() -> np.ndarray:
    """Compute the check bits (polynomial remainder) for every possible message."""
    remainder = np.arange(1 << _MESSAGE_BITS) << _CHECK_BITS
    for shift in reversed(range(_MESSAGE_BITS)):
        remainder ^= (remainder >> shift + _CHECK_BITS & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return remainder.astype(np.uint16)


@cache
def _build_neighbour_tables(slack: int) -> tuple[np.ndarray, ...]:
    """Build per-syndrome lookup tables of nearby codewords, ordered nearest first.

    Returns the XOR masks to apply to the message, their distances beyond the covering radius, each
    syndrome's start offset, and its cumulative entry counts for excess distances 0 to ``slack``.
    """
    syndromes = np.arange(1 << _CHECK_BITS, dtype=np.uint16)
    distance = np.bitwise_count(syndromes[:, None] ^ _compute_check_bits())
    distance += np.bitwise_count(np.arange(1 << _MESSAGE_BITS))
    all_excess = np.maximum(distance, _COVERING_RADIUS) - _COVERING_RADIUS
    syndrome, xor_masks = np.nonzero(all_excess <= slack)
    excess = all_excess[syndrome, xor_masks].astype(np.int64)
    order = np.lexsort([excess, syndrome])
    counts = np.stack(
        [(all_excess <= limit).sum(axis=1) for limit in range(slack + 1)], axis=1
    )
    return (
        xor_masks[order],
        excess[order],
        lengths_to_offsets(counts[:, -1])[:-1],
        counts,
    )
