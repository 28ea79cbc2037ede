"""Tests for sequence packing: token preservation, capacity limits and packing efficiency."""

import random
from collections import defaultdict
from itertools import combinations, permutations
from zlib import crc32

import numpy as np
import pytest

from playmart.llm import queries
from playmart.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    split_documents,
    exchange_search,
    pack,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, plain_ids, read_table_rows


def reference_chunks(rows, capacity):
    for doc_id, text in rows:
        ids = np.array(plain_ids(text), "<u4")
        end_offsets = list(range(len(ids), 0, -capacity))[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


def validate_bin_fills(packed_rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def test_splits_packs_and_assembles_edge_case_rows(spark):
    rows = make_edge_case_rows() + [(9, "same")] * 700
    packed_df = pack(
        split_documents(documents(spark, rows), 100), 100, group_pieces=300
    )
    packed_rows = packed_df.collect()
    assert_same_rows(
        [(*row[:4], bytes(row.ids)) for row in packed_rows],
        list(reference_chunks(rows, 100)),
    )
    validate_bin_fills(packed_rows, 100)
    assert len({row.sequence_id >> 32 for row in packed_rows if row.doc_id == 9}) > 2
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[r.sequence_id][4 * r.offset :].startswith(r.ids) for r in packed_rows
    )


def test_empty_input_returns_no_chunks(spark):
    assert pack(split_documents(documents(spark, []))).count() == 0


def test_corpus_sequence_count_is_near_lower_bound(spark, small_source):
    packed_rows = queries.packed_sequences(spark, small_source).collect()
    chunks = reference_chunks(
        read_table_rows(small_source, "documents", "doc_id", "text"), 2048
    )
    assert_same_rows(
        [row[:5] for row in packed_rows], [(*c[:4], crc32(c[4])) for c in chunks]
    )
    sequence_lengths = validate_bin_fills(packed_rows, 2048)
    assert len(sequence_lengths) <= 1.003 * sum(sequence_lengths) / 2048 + 1


def test_exchange_search_uses_fewer_bins_than_best_fit():
    lengths = [4, 4, 3, 3, 3, 3] * 30
    greedy_bins = best_fit_decreasing(lengths, 10)
    assert (len(greedy_bins), len(exchange_search(greedy_bins, lengths, 10))) == (
        70,
        60,
    )


@pytest.mark.parametrize("seed", range(20))
def test_exchange_search_reaches_lower_bound_or_local_optimum(seed):
    rng = random.Random(seed)
    lengths = [rng.randint(18, 62) for _ in range(60)]
    bins = exchange_search(best_fit_decreasing(lengths, 100), lengths, 100)
    assert sorted(item for items in bins for item in items) == list(range(60))
    lengths_by_bin = [[lengths[item] for item in items] for items in bins]
    assert all(0 < sum(item_lengths) <= 100 for item_lengths in lengths_by_bin)
    gains = [
        sum(incoming) - sum(outgoing)
        for target_bin, source_bin in permutations(lengths_by_bin, 2)
        for n_outgoing, n_incoming in [(0, 1), (1, 1), (2, 1), (1, 2)]
        for outgoing in combinations(target_bin, n_outgoing)
        for incoming in combinations(source_bin, n_incoming)
        if sum(target_bin) > sum(source_bin)
        and sum(target_bin) + sum(incoming) - sum(outgoing) <= 100
    ]
    assert len(bins) == -(-sum(lengths) // 100) or max(gains) <= 0
