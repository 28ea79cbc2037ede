"""Tokenization and feature extraction for the secret tagger.

A token is a run of letters, digits and ``+/_-``, or a run of other visible characters. Its features
are its shape and prefix, the neighbouring words and shapes, and the document type.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from playmart.llm.arrays import flatten_bytes, lengths_to_offsets
from playmart.llm.crf import FEATURE_BITS

NUM_FEATURES = 10

_LOWER, _UPPER, _DIGIT, _JOINER, _FOREIGN, _NOT_HEX, _MARK, _CODE_MARK = (
    1 << n for n in range(8)
)
_CHAR_CLASSES = {
    _LOWER: string.ascii_lowercase.encode(),
    _UPPER: string.ascii_uppercase.encode(),
    _DIGIT: string.digits.encode(),
    _JOINER: b"+/_-",
    _FOREIGN: bytes(range(128, 256)),
    _NOT_HEX: (string.ascii_lowercase[6:] + string.ascii_uppercase[6:]).encode(),
    _MARK: bytes(
        b for b in range(33, 127) if not chr(b).isalnum() and b not in b"+/_-"
    ),
    _CODE_MARK: b"=:;{}[]<>\"'",
}
_BYTE_CLASS_FLAGS = bytes(
    sum(flag for flag, chars in _CHAR_CLASSES.items() if b in chars) for b in range(256)
)
_LENGTH_BUCKETS = np.searchsorted(
    [2, 4, 6, 8, 12, 16, 20, 24, 32, 48], np.arange(64), side="right"
)
_PREFIX_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(8)], np.uint64)
_LOWERCASE_MASK = np.uint64(0x2020_2020_2020_2020)
_HASH_MULTIPLIER = 0x9E37_79B9_7F4A_7C15


@dataclass(frozen=True)
class Tokens:
    """Columnar token data: each token's text index, byte range in ``data``, and features."""

    data: np.ndarray
    text_offsets: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    features: list[np.ndarray]

    def code_points(self, first_idx: np.ndarray, last_idx: np.ndarray) -> np.ndarray:
        """Convert inclusive token ranges to start and end code point offsets within their texts."""
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)
        offsets = np.stack(
            [
                self.text_offsets[self.rows[first_idx]],
                self.starts[first_idx],
                self.ends[last_idx],
            ]
        )
        offsets -= np.searchsorted(continuation_offsets, offsets)
        return offsets[1:] - offsets[0]


def tokenize(texts: pa.Array) -> Tokens:
    """Tokenize all texts and extract features. Context features never cross text boundaries."""
    data, offsets = flatten_bytes(texts)
    byte_flags = np.frombuffer(data.tobytes().translate(_BYTE_CLASS_FLAGS), np.uint8)
    byte_type = np.minimum(byte_flags, 1) | byte_flags & _MARK
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_type[1:] != byte_type[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & (byte_type > 0))
    ends = np.flatnonzero(is_boundary[1:] & (byte_type > 0)) + 1
    bounds = np.searchsorted(starts, offsets)
    rows = np.repeat(np.arange(len(texts)), np.diff(bounds))
    lengths = ends - starts

    # Random strings switch between uppercase, lowercase and digits far more often than words do.
    alnum_class = byte_flags & (_LOWER | _UPPER | _DIGIT)
    transitions = ~is_boundary[:-1]
    transitions[1:] &= alnum_class[1:] != alnum_class[:-1]
    transitions = np.minimum(np.add.reduceat(transitions, starts, dtype=np.int32), 63)
    token_flags = np.bitwise_or.reduceat(byte_flags, starts).astype(np.int64)
    coarse_shape = token_flags << 4 | _LENGTH_BUCKETS.take(lengths, mode="clip")
    shape = coarse_shape << 4 | _LENGTH_BUCKETS[transitions]

    byte_windows = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), 0, (1,)
    )
    prefix = byte_windows[starts] & _PREFIX_MASKS[np.minimum(lengths, 4)]
    suffix_lengths = np.minimum(lengths, 5)
    suffix = (byte_windows[ends - suffix_lengths] | _LOWERCASE_MASK) & _PREFIX_MASKS[
        suffix_lengths
    ]

    def get_context(values: np.ndarray, offset: int) -> np.ndarray:
        shifted = np.roll(values, -offset)
        pad_idx = (
            bounds[:, None] + np.arange(min(-offset, 0), max(-offset, 0))
        ).ravel()
        shifted[pad_idx[(pad_idx >= 0) & (pad_idx < len(values))]] = 0
        return shifted

    adjacent_to_prev = (get_context(ends, -1) == starts) & (starts > 0)
    doc_type = _classify_texts(token_flags, bounds)[rows]
    features = [
        shape,
        token_flags,
        prefix,
        *(get_context(suffix, offset) for offset in (-3, -2, -1, 1)),
        (get_context(shape, -1) << 1 | adjacent_to_prev) << 8 | token_flags,
        (get_context(shape, 1) << 1 | get_context(adjacent_to_prev, 1)) << 8
        | token_flags,
        coarse_shape << 4 | doc_type,
    ]
    return Tokens(
        data,
        offsets,
        rows,
        starts,
        ends,
        list(map(_hash_feature, features, range(NUM_FEATURES))),
    )


def _classify_texts(token_flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Bin texts from prose to code by their fractions of tokens with code symbols and with digits."""
    doc_types = np.zeros(len(bounds) - 1, np.int64)
    for flag in (_CODE_MARK, _DIGIT):
        fraction = np.diff(
            lengths_to_offsets(token_flags & flag > 0)[bounds]
        ) / np.maximum(np.diff(bounds), 1)
        doc_types = doc_types << 2 | np.searchsorted([0.05, 0.2], fraction)
    return doc_types


def _hash_feature(values: np.ndarray, feature_idx: int) -> np.ndarray:
    hashes = values.view(np.uint64) + np.uint64(feature_idx + 1 << 44)
    hashes *= np.uint64(_HASH_MULTIPLIER)
    hashes >>= np.uint64(64 - FEATURE_BITS)
    return hashes.view(np.int64)
