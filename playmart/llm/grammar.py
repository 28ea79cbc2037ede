"""Re-Pair grammar compression: shorten a sequence by replacing frequent symbol pairs with rules.

Based on Larsson and Moffat, "Off-line dictionary-based compression" (2000). Instead of one pair at
a time, each pass replaces every pair that is more frequent than the two pairs overlapping it.
"""

from dataclasses import dataclass

import numpy as np

from playmart.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets

# Storing a rule costs about three symbols, so it only saves space from its fourth use.
MIN_USES = 4
MAX_IDS = 1 << 20

_MIN_GAIN_PER_PASS = 0.01
_BITS = 21
_MASK = (1 << _BITS) - 1


@dataclass(frozen=True)
class Grammar:
    """A grammar whose symbols index ``terminals``, then ``rules``, and expand to ``lengths`` ids."""

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray

    def expand(self, symbols: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Decode ids ``start:stop`` from ``symbols``, expanding only rules that overlap the range."""
        ids = np.empty(stop - start, self.terminals.dtype)
        positions = lengths_to_offsets(self.lengths[symbols])[:-1] - start
        while len(symbols):
            in_range = (positions < len(ids)) & (positions + self.lengths[symbols] > 0)
            is_rule = symbols >= len(self.terminals)
            terminal_idx = np.flatnonzero(in_range & ~is_rule)
            rule_idx = np.flatnonzero(in_range & is_rule)
            ids[positions[terminal_idx]] = self.terminals[symbols[terminal_idx]]
            left, right = self.rules.take(
                symbols[rule_idx] - np.int64(len(self.terminals)), 0
            ).T
            positions = positions[rule_idx]
            symbols = np.concatenate([left, right])
            positions = np.concatenate([positions, positions + self.lengths[left]])
        return ids


def re_pair(ids: np.ndarray) -> tuple[Grammar, np.ndarray]:
    """Compress up to ``MAX_IDS`` ids, returning the grammar and the encoded symbols.

    A rare pair never becomes frequent, so each pass recounts only previously frequent or new pairs.
    Compression stops when a pass shortens the sequence by less than 1%.
    """
    if len(ids) > MAX_IDS:
        raise ValueError(f"one grammar holds at most {MAX_IDS} ids")
    present = np.bincount(ids) > 0
    terminals = np.flatnonzero(present).astype(ids.dtype)
    symbols = (np.cumsum(present, dtype=np.int32) - 1).take(ids)
    rules = np.empty((0, 2), np.int64)
    lengths = np.ones(len(terminals), np.int64)
    is_candidate = np.ones(len(symbols), bool)
    while len(symbols) > MIN_USES:
        positions, pairs, counts = _find_frequent_pairs(
            symbols, np.flatnonzero(is_candidate[:-1])
        )
        is_candidate = np.zeros(len(symbols), bool)
        is_candidate[positions] = True
        positions, pairs, counts = _remove_overlaps(
            positions, pairs, counts, is_candidate
        )
        symbols[positions] = np.repeat(
            np.arange(len(pairs), dtype=np.int32) + len(lengths), counts
        )
        is_candidate[positions] = is_candidate[positions - 1] = True
        retained = np.ones(len(symbols), bool)
        retained[positions + 1] = False
        retained = np.flatnonzero(retained)
        symbols = symbols.take(retained)
        is_candidate = is_candidate.take(retained)
        rules = np.concatenate([rules, pairs])
        lengths = np.concatenate([lengths, lengths[pairs].sum(axis=1)])
        if len(positions) < _MIN_GAIN_PER_PASS * len(symbols):
            break
    return Grammar(terminals, rules, lengths), symbols


def _find_frequent_pairs(
    symbols: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Find frequent pairs at ``positions``. Return positions grouped by pair, pairs and counts."""
    keys = symbols.take(positions).astype(np.int64)
    for part in (symbols[1:].take(positions), positions):
        keys <<= _BITS
        keys |= part
    keys.sort()
    runs = run_offsets(keys >> _BITS)
    counts = np.diff(runs)
    frequent = np.flatnonzero(counts >= MIN_USES)
    starts, counts = runs[frequent], counts[frequent]
    pairs = np.stack([keys[starts] >> 2 * _BITS, keys[starts] >> _BITS & _MASK], axis=1)
    return keys.take(concat_ranges(starts, counts)) & _MASK, pairs, counts


def _remove_overlaps(
    positions: np.ndarray,
    pairs: np.ndarray,
    counts: np.ndarray,
    is_candidate: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Select occurrences that outrank both neighbours, keeping pairs with ``MIN_USES`` or more.

    Selected positions are cleared from ``is_candidate`` in place, so a pair that does not become
    a rule stops blocking its neighbours.
    """
    ranks = np.empty(len(pairs), np.int32)
    ranks[np.argsort(counts, kind="stable")] = np.arange(1, len(pairs) + 1)
    priority = np.zeros(len(is_candidate), np.int32)
    priority[positions] = np.repeat(ranks, counts)
    is_best = priority > 0
    is_best[1:] &= priority[1:] >= priority[:-1]
    is_best[:-1] &= priority[:-1] >= priority[1:]
    is_candidate &= ~is_best

    # Neighbours tie only within a run of one repeated symbol; select every other pair there.
    tied = np.flatnonzero(is_best[1:] & is_best[:-1])
    runs = run_offsets(tied - np.arange(len(tied)))
    offset_in_run = tied - np.repeat(tied[runs[:-1]], np.diff(runs))
    is_best[tied[offset_in_run % 2 == 0] + 1] = False

    is_selected = is_best.take(positions)
    use_counts = np.add.reduceat(
        is_selected, lengths_to_offsets(counts)[:-1], dtype=np.int64
    )
    is_frequent = use_counts >= MIN_USES
    return (
        positions.compress(is_selected & np.repeat(is_frequent, counts)),
        pairs[is_frequent],
        use_counts[is_frequent],
    )
