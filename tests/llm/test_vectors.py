"""Test embedding deduplication and nearest-neighbour search against brute-force comparison."""

from collections import defaultdict

import numpy as np
import pytest

from playmart.llm import queries
from playmart.llm.cap_filters import CapFilters
from playmart.llm.embedding_dedup import find_near_duplicate_vectors
from playmart.llm.neighbours import build_index, search
from playmart.llm.pruned_graph import prune
from playmart.llm.vectors import l2_normalize_rows
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    embeddings,
    get_min_id,
    find_connected_components,
    read_table_rows,
)

INVALID_VECTORS = list(
    enumerate([None, [], [0.0, -0.0], [1.0, None], [np.nan, 1.0], [np.inf]], 90_000)
)


def generate_clustered_vectors(seed, n_unclustered, cluster_specs):
    """Return shuffled random vectors, including one cluster per (size, standard deviation) pair."""
    rng = np.random.default_rng(seed)
    clusters = [
        rng.normal(size=64) + std * rng.normal(size=(n, 64)) for n, std in cluster_specs
    ]
    return rng.permutation(
        np.vstack([rng.normal(size=(n_unclustered, 64)), *clusters])
    ).astype("f4")


def find_exact_neighbours(rows, query_id, query_vector, k=10):
    distances = np.linalg.norm(
        np.array([v for _, v in rows], float) - np.array(query_vector, float), axis=1
    )
    return sorted(
        (d, i) for d, (i, _) in zip(distances.tolist(), rows) if i != query_id
    )[:k]


def compute_recall(rows, results):
    neighbours_by_query = defaultdict(list)
    vectors = dict(rows)
    for row in sorted(results, key=lambda row: row.rank):
        neighbours_by_query[row.query_id].append((row.score, row.vec_id))
        exact_distance = np.linalg.norm(
            np.subtract(vectors[row.vec_id], vectors[row.query_id], dtype=float)
        )
        assert row.score == pytest.approx(exact_distance, rel=1e-12)
    assert all(
        len(neighbours) == 10 and neighbours == sorted(neighbours)
        for neighbours in neighbours_by_query.values()
    )
    hits = [
        {i for _, i in neighbours}
        & {i for _, i in find_exact_neighbours(rows, query_id, vectors[query_id])}
        for query_id, neighbours in neighbours_by_query.items()
    ]
    return len(neighbours_by_query), np.mean(list(map(len, hits))) / 10


def test_list_decoding_returns_exactly_the_directions_above_threshold():
    filters = CapFilters(dimension=48, parts=9, height=0.3, codes=2, seed=3)
    unit_vectors = l2_normalize_rows(np.random.default_rng(0).normal(size=(50, 48)))
    subcodes = [filters.part_lists(code) for code in range(2)]
    directions = np.array(
        [a + b + c for x, y, z in subcodes for a in x for b in y for c in z]
    )
    assert np.linalg.norm(directions, axis=1) == pytest.approx(1)
    filter_ids, offsets = filters.passed(unit_vectors)
    expected = [
        np.flatnonzero(directions @ vector >= 0.3).tolist() for vector in unit_vectors
    ]
    assert [part.tolist() for part in np.split(filter_ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("block_rows", [512, 40])
def test_edge_counts_and_components_match_brute_force(spark, block_rows):
    vectors = generate_clustered_vectors(
        1, 200, [(200, 0.08), (90, 0.22), (70, 0.16), *[(2, 0.22)] * 40]
    )
    rows = list(enumerate(vectors))
    rows += [
        rows[0],
        rows[0],
        (None, vectors[1]),
        (3, vectors[4]),
        (-5, vectors[5] * 1e30),
    ]
    ids = [i for i, _ in rows]
    unit_vectors = l2_normalize_rows(np.array([v for _, v in rows], float))
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    expected = [
        (
            i,
            int(n_matches) - 1,
            get_min_id(ids, component),
            i == get_min_id(ids, component),
        )
        for i, n_matches, component in zip(
            ids, adjacency.sum(axis=1), find_connected_components(adjacency)
        )
    ]
    expected += [(i, 0, i, True) for i, _ in INVALID_VECTORS] + [
        (-2, 1, -2, True),
        (-1, 1, -2, False),
    ]
    input_df = embeddings(
        spark, rows + INVALID_VECTORS + [(-2, [1.0]), (-1, [2.0, 0.1])]
    )
    assert_same_rows(
        find_near_duplicate_vectors(input_df, miss_rate=1e-7, block_rows=block_rows),
        expected,
    )


@pytest.mark.parametrize("rows", [[], INVALID_VECTORS])
def test_no_duplicates_or_neighbours_without_valid_vectors(spark, rows):
    input_df = embeddings(spark, rows)
    assert_same_rows(
        find_near_duplicate_vectors(input_df), [(i, 0, i, True) for i, _ in rows]
    )
    assert search(build_index(input_df), input_df).count() == 0


def test_pruning_drops_occluded_neighbour_unless_relaxed():
    points = np.array([[0, 0], [1, 0], [9, 0], [0, 2], [1.1, 0]], np.float32)
    prune_args = points, np.array([0]), np.array([[4, 3, 2, 1, 1, 0, 5]]), 4
    assert prune(*prune_args, relax=1.0).tolist() == [[1, 3, 5, 5]]
    assert prune(*prune_args, relax=1.2).tolist() == [[1, 3, 2, 5]]


def test_recall_with_large_duplicate_clusters(spark):
    rows = list(
        enumerate(
            generate_clustered_vectors(2, 3000, [(2000, 0.1), (600, 0.0), (40, 0.3)])
        )
    )
    input_df = embeddings(spark, rows + INVALID_VECTORS)
    index_df = build_index(input_df, shard_rows=3000)
    assert index_df.selectExpr("sum(size(vec_ids))").first()[0] == len(rows)
    results = search(
        index_df, input_df.filter("vec_id % 50 = 0"), block_rows=40
    ).collect()
    assert compute_recall(rows, results) == (113, pytest.approx(1, abs=0.03))


def test_small_index_returns_all_candidates_with_ties_broken_by_lowest_id(spark):
    rows = [
        (5, [1.0, 0.0]),
        (3, [1.0]),
        (3, [1.0]),
        (4, [1.0, 0.0]),
        (None, [1.0]),
        (6, [1.0, 2.0]),
    ]
    input_df = embeddings(spark, rows)
    expected = [(5, 1, 3, 0.0), (5, 2, 4, 0.0), (5, 3, 6, 2.0)]
    assert_same_rows(
        search(build_index(input_df, shard_rows=2), input_df.filter("vec_id = 5")),
        expected,
    )


def test_recall_on_stored_embeddings(spark, large_source):
    rows = read_table_rows(large_source, "embeddings", "vec_id", "embedding")
    results = queries.nearest_neighbours(spark, large_source).collect()
    assert compute_recall(rows, results) == (20, pytest.approx(1, abs=0.03))
