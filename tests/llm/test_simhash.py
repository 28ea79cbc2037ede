"""Test SimHash near-duplicate grouping against brute-force pairwise comparison."""

import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from playmart.llm import queries
from playmart.llm.anchors import find_anchors_within, find_nearest_anchors
from playmart.llm.components import with_components
from playmart.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from playmart.operators.rows import create_literal_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    documents,
    get_min_id,
    make_edge_case_rows,
    generate_text,
    find_connected_components,
    read_table_rows,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_duplicate_groups(rows, max_distance=3):
    fingerprints = np.array(
        [reference_fingerprint(text) for _, text in rows], np.uint64
    )
    return fingerprints, find_connected_components(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    )


@pytest.fixture(scope="module")
def rows():
    near_duplicates = [
        (100 + i, f"{generate_text(1, 150)} {generate_text(i, 1 + i % 4)}")
        for i in range(300)
    ]
    return (
        make_edge_case_rows()
        + near_duplicates
        + [(20, "Two WORDS"), (21, "two\twords"), (22, "É"), (23, "é")]
    )


def test_anchors_cover_all_fingerprints_within_hamming_distance_three():
    flip_masks = [
        sum(1 << b for b in bits)
        for n in range(4)
        for bits in combinations(range(64), n)
    ]
    flip_masks = np.array(flip_masks, np.uint64).view(np.int64)
    for fingerprint in [0, -1, *np.random.default_rng(1).integers(-(2**63), 2**63, 20)]:
        anchors = find_anchors_within(np.array([fingerprint]), 3)[1]
        assert sorted(anchors) == sorted(
            set(find_nearest_anchors(fingerprint ^ flip_masks))
        )


@pytest.mark.parametrize(("distance", "block_rows"), [(3, 1024), (2, 4)])
def test_groups_match_brute_force(spark, rows, distance, block_rows):
    fingerprints, groups = reference_duplicate_groups(rows, distance)
    ids = [doc_id for doc_id, _ in rows]
    expected = list(
        zip(
            ids,
            fingerprints.view(np.int64).tolist(),
            (get_min_id(ids, g) for g in groups),
        )
    )
    assert_same_rows(
        find_near_duplicate_groups(documents(spark, rows), 3, distance, block_rows),
        expected,
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark, rows):
    input_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(input_df)
    groups = set(map(frozenset, reference_duplicate_groups(rows)[1]))
    assert deduplicated_df.columns == input_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(get_min_id([i for i, _ in rows], g),) for g in groups],
    )


def test_corpus_groups_match_brute_force(spark, small_source):
    rows = read_table_rows(small_source, "documents", "doc_id", "text")
    ids = [doc_id for doc_id, _ in rows]
    expected = [
        (i, f"{fp:016x}", get_min_id(ids, g))
        for i, fp, g in zip(ids, *reference_duplicate_groups(rows))
    ]
    assert_same_rows(queries.simhash_groups(spark, small_source), expected)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0


@pytest.mark.parametrize("shuffled", [False, True])
def test_finds_connected_components_across_many_small_groups(spark, shuffled):
    node_ids = (
        np.random.default_rng(2).permutation(600) if shuffled else np.arange(600)
    ).tolist()
    chain, star = node_ids[:400], node_ids[400:590]
    edges = [*zip(chain, chain[1:]), *((star[-1], leaf) for leaf in star[:-1])]
    edges_df = create_literal_df(
        spark, [(max(e), min(e)) for e in edges], "node long, root long"
    )
    nodes_df = spark.range(600).selectExpr("id AS node", "-id AS label")
    expected = [
        (n, -max(chain if n in chain else star if n in star else [n])) for n in node_ids
    ]
    assert_same_rows(
        with_components(nodes_df, edges_df, 100).select("node", "component"), expected
    )
