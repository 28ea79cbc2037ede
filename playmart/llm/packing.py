"""Bin packing of documents into fixed-capacity training sequences.

Document pieces are randomly partitioned into groups with similar length distributions. Each group
is packed with best-fit decreasing, then improved by exchanging pieces between underfull bins.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from playmart.llm.arrays import to_binary_array, concat_ranges, slice_texts
from playmart.llm.dealing import deal
from playmart.llm.tasks import select_ids_and_texts, map_batches, map_groups
from playmart.llm.tokens import SLICE_BYTES, get_encoder, resolve_tokenizer_path

CAPACITY = 2048

# (outgoing, incoming) piece counts: a move, then 1-for-1, 2-for-1 and 1-for-2 swaps.
_EXCHANGES = ((0, 1), (1, 1), (2, 1), (1, 2))

Bin = list[int]


def split_documents(
    documents: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None
) -> DataFrame:
    """Tokenize documents and split them into ``doc_id, piece, start, length, ids`` (u32 bytes).

    Each document ends with an end-of-text token; a null or empty text yields only that token. Only
    documents longer than ``capacity`` are split, and only their first piece may be shorter than
    that. Every row is processed, regardless of its ``doc_id``.
    """
    path = resolve_tokenizer_path(tokenizer)

    def tokenize_and_split(batches):
        for batch in batches:
            for chunk in slice_texts(batch["text"], SLICE_BYTES):
                ids, offsets = get_encoder(path).encode(batch["text"][chunk])
                piece_counts = -(-np.diff(offsets) // capacity)
                doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
                piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
                ends = (
                    offsets[doc_idx + 1]
                    - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
                )
                bounds = np.append(0, ends)
                doc_ids = batch["doc_id"][chunk].take(doc_idx)
                starts = bounds[:-1] - offsets[doc_idx]
                yield doc_ids, piece_idx, starts, np.diff(bounds), to_binary_array(
                    ids, bounds
                )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(select_ids_and_texts(documents), tokenize_and_split, schema)


def pack(
    pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = 20_000
) -> DataFrame:
    """Assign a ``sequence_id`` and contiguous ``offset`` to each row from :func:`split_documents`.

    Existing columns with those names are replaced; others are preserved. Duplicate rows are packed
    separately. Ties on length are broken by a hash of ``doc_id`` and ``piece``, so the result is
    deterministic.
    """

    def pack_group(group):
        group = group.sort_by("draw")
        lengths = group["length"].to_pylist()
        if not all(length and 0 < length <= capacity for length in lengths):
            raise ValueError(f"pieces must be 1 to {capacity} long")
        bins = exchange_search(
            best_fit_decreasing(lengths, capacity), lengths, capacity
        )
        sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
        for sequence_id, bin_pieces in enumerate(bins, group["group"][0].as_py() << 32):
            offset = 0
            for piece in bin_pieces:
                sequence_ids[piece], offsets[piece] = sequence_id, offset
                offset += lengths[piece]
        return group["row"], sequence_ids, offsets

    grouped_df = deal(
        pieces.drop("sequence_id", "offset"), ["doc_id", "piece"], group_pieces
    )
    schema = f"{grouped_df.select('row').schema.toDDL()}, sequence_id long, offset long"
    packed_df = map_groups(
        grouped_df.withColumn("length", col("row.length")), "group", pack_group, schema
    )
    return packed_df.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each piece, longest first, to the bin with the least free space that still fits it."""
    bins = []
    bins_by_space = defaultdict(list)
    space_bitset = 0
    for piece in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        if fit_bitset := space_bitset >> lengths[piece]:
            free_space = lengths[piece] + (fit_bitset & -fit_bitset).bit_length() - 1
            target_bin = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                space_bitset ^= 1 << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(piece)
        bins_by_space[free_space - lengths[piece]].append(target_bin)
        space_bitset |= 1 << free_space - lengths[piece]
    return bins


def exchange_search(
    bins: list[Bin], lengths: Sequence[int], capacity: int
) -> list[Bin]:
    """Reduce the bin count by local search, moving tokens from emptier to fuller bins.

    Stops when no exchange is possible or the bin count reaches its lower bound. Every exchange
    increases the sum of squared loads, which guarantees termination and concentrates free space in
    the emptiest bins until they can be removed.
    """
    min_bins = -(-sum(lengths) // capacity)
    while len(bins) > min_bins and _sweep(bins, lengths, capacity):
        bins = [bin_pieces for bin_pieces in bins if bin_pieces]
    return bins


def _sweep(bins: list[Bin], lengths: Sequence[int], capacity: int) -> bool:
    """Exchange pieces between each underfull bin, fullest first, and the emptier bins.

    Modifies ``bins`` in place and returns True if any exchange was made.
    """
    loads = [sum(lengths[piece] for piece in bin_pieces) for bin_pieces in bins]
    heap = [(-load, bin_id) for bin_id, load in enumerate(loads) if load < capacity]
    heapify(heap)
    candidates = _ExchangeCandidates(lengths)
    for _, bin_id in sorted(heap):
        candidates.post(bin_id, bins[bin_id])

    improved = False
    while heap:
        negative_load, target = heappop(heap)
        if -negative_load != loads[target] or not candidates.withdraw(target):
            continue
        while exchange := candidates.best_for(bins[target], capacity - loads[target]):
            gain, source, outgoing, incoming = exchange
            bins[target] = [
                piece for piece in bins[target] if piece not in outgoing
            ] + list(incoming)
            bins[source] = [
                piece for piece in bins[source] if piece not in incoming
            ] + list(outgoing)
            loads[target] += gain
            loads[source] -= gain
            candidates.withdraw(source)
            if bins[source]:
                candidates.post(source, bins[source])
                heappush(heap, (-loads[source], source))
            improved = True
    return improved


class _ExchangeCandidates:
    """Index of single pieces and pairs available for exchange, keyed by count and total length."""

    def __init__(self, lengths: Sequence[int]) -> None:
        self._lengths = lengths
        self._givers = defaultdict(dict)
        self._totals = {1: 0, 2: 0}
        self._posted = {}

    def post(self, bin_id: int, bin_pieces: Bin) -> None:
        self._posted[bin_id] = {
            (count, total): pieces
            for count in self._totals
            for total, pieces in self._subsets(bin_pieces, count)
        }
        for (count, total), pieces in self._posted[bin_id].items():
            self._givers[count, total][bin_id] = pieces
            self._totals[count] |= 1 << total

    def withdraw(self, bin_id: int) -> bool:
        """Remove a bin's candidates from the index. Return False if it had none."""
        entries = self._posted.pop(bin_id, ())
        for count, total in entries:
            del self._givers[count, total][bin_id]
            if not self._givers[count, total]:
                self._totals[count] ^= 1 << total
        return bool(entries)

    def best_for(self, bin_pieces: Bin, free_space: int) -> tuple | None:
        """Find the exchange that fills the most free space.

        Returns (gain, source bin id, outgoing pieces, incoming pieces), or None if there is none.
        """
        best = None
        best_gain = 0
        gain_mask = (2 << free_space) - 2
        for num_out, num_in in _EXCHANGES:
            for total, outgoing in self._subsets(bin_pieces, num_out):
                if best_gain == free_space:
                    return best
                gain = (self._totals[num_in] >> total & gain_mask).bit_length() - 1
                if gain > best_gain:
                    source, incoming = next(
                        reversed(self._givers[num_in, total + gain].items())
                    )
                    best = (gain, source, outgoing, incoming)
                    best_gain = gain
        return best

    def _subsets(self, bin_pieces: Bin, count: int) -> Iterator[tuple[int, tuple]]:
        """Yield (total length, pieces) for subsets of ``count`` pieces.

        At most ``count`` pieces of each length are needed to cover every possible total.
        """
        by_length = defaultdict(list)
        for piece in bin_pieces:
            by_length[self._lengths[piece]].append(piece)
        for pieces in combinations(
            [p for group in by_length.values() for p in group[:count]], count
        ):
            yield sum(map(self._lengths.__getitem__, pieces)), pieces
