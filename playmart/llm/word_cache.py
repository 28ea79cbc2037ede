"""Per-worker cache of expensive results for recently seen words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from playmart.llm.arrays import to_binary_array

# Short words are used directly as keys, padded with 0xFF, which never occurs in UTF-8.
_KEY_BYTES = 24
_PADDING_MASKS = np.triu(np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)).view(
    np.uint64
)
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)


class WordCache:
    """Fixed-size, direct-mapped cache. Each slot stores a word's key and ``n_values`` numbers.

    A hash collision evicts the existing entry. Keys are compared in full, so results are exact.
    """

    def __init__(self, n_values: int, kind: type, size_bytes: int) -> None:
        n_columns = len(_HASH_MULTIPLIERS) + n_values
        self._slots = np.zeros((size_bytes // (8 * n_columns), n_columns), np.uint64)
        self._kind = kind

    def look_up(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        compute: Callable[[pa.Array], np.ndarray],
    ) -> np.ndarray:
        """Return a row of 8-byte values per word, calling ``compute`` on distinct cache misses."""
        lengths = np.diff(offsets)
        padded_data = np.append(data, np.zeros(_KEY_BYTES, np.uint8))
        sliding_windows = np.ndarray(
            len(data) + 1, f"V{_KEY_BYTES}", padded_data, strides=(1,)
        )
        keys = (
            sliding_windows[offsets[:-1]]
            .view(np.uint64)
            .reshape(-1, len(_HASH_MULTIPLIERS))
        )
        keys |= _PADDING_MASKS.take(lengths, 0, mode="clip")
        hashes = keys @ _HASH_MULTIPLIERS
        slots = (
            ((hashes ^ hashes >> 32) * _HASH_MULTIPLIERS[0] >> 32) * len(self._slots)
            >> 32
        ).view(np.int64)

        entries = self._slots.take(slots, 0)
        misses = lengths >= _KEY_BYTES
        for stored_key, key in zip(entries.T, keys.T):
            misses |= stored_key != key
        values = entries[:, len(_HASH_MULTIPLIERS) :].view(self._kind)
        misses = np.flatnonzero(misses)
        if len(misses):
            words = to_binary_array(data, offsets).take(misses).dictionary_encode()
            values[misses] = compute(words.dictionary)[words.indices.to_numpy()]
            entries[misses, : len(_HASH_MULTIPLIERS)] = keys[misses]
            self._slots[slots[misses]] = entries[misses]
        return values
