"""Find near-duplicate embeddings: join on spherical cap filters, then verify cosine similarity."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from playmart.llm.arrays import flatten_lists, to_list_array, concat_ranges
from playmart.llm.cap_filters import CapFilters
from playmart.llm.components import build_spanning_stars, with_components
from playmart.llm.tasks import map_batches, get_shuffle_partitions
from playmart.llm.tiles import in_order, map_tiles, assign_tiles
from playmart.llm.vectors import select_ids_and_vectors, padded, l2_normalize_rows
from playmart.operators.joins import lookup
from playmart.storage.scratch import materialize

_CLIQUE_MARGIN = 1e-9


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    miss_rate: float = 1e-4,
    seed: int = 0,
    block_rows: int = 512,
) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Rows are linked if their double-precision cosine similarity is at least ``threshold``. A pair
    exactly at the threshold is missed with probability ``miss_rate``; closer pairs are missed far
    less often. Each connected component takes its minimum ID, and the rows with that ID are kept.

    Null vectors, zero vectors and vectors with null or non-finite values are never linked. Shorter
    vectors are zero-padded. Duplicate rows are all returned and count as links to one another.
    ``component_id`` is null only if every ID in the component is null. Other columns are ignored.
    """
    rows = select_ids_and_vectors(embeddings)
    by_vector = rows.filter(col("vector").isNotNull()).groupBy("vector")
    nodes = by_vector.agg(count("*").alias("copies"), F.min("vec_id").alias("label"))
    nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))
    n_nodes, dimension = nodes.agg(count("*"), F.max(size("vector"))).first()
    filters = CapFilters.designed_for(
        n_nodes, dimension or 0, threshold, miss_rate, seed
    )

    members = materialize(
        _find_candidate_buckets(materialize(_assign_filters(nodes, filters)))
    )
    hot_buckets = members.filter(col("count") > block_rows // 8)
    cliques = materialize(_find_cliques(nodes, hot_buckets, threshold))
    verified_links = _verify_links(nodes, members, cliques, threshold, block_rows)
    links = materialize(verified_links.union(_build_clique_links(cliques)))
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = with_components(
        lookup(nodes, link_counts, ["node"]), links.filter("node != root")
    )

    component_id = coalesce("component", "vec_id")
    return lookup(rows, components, ["vector"]).select(
        "vec_id",
        (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _assign_filters(nodes: DataFrame, filters: CapFilters) -> DataFrame:
    def match_filters(batches):
        for batch in batches:
            unit_vectors = l2_normalize_rows(padded(batch["vector"], filters.dimension))
            yield batch["node"], to_list_array(*filters.passed(unit_vectors))

    nodes = nodes.select("node", "vector").repartition(
        get_shuffle_partitions(nodes), "node"
    )
    return map_batches(nodes, match_filters, "node long, filters array<long>")


def _find_candidate_buckets(node_filters: DataFrame) -> DataFrame:
    """Return the members and ``count`` of each filter bucket with more than one node.

    Near-duplicates share dozens of buckets, so buckets with identical members are deduplicated.
    """
    members = node_filters.select("node", explode("filters").alias("bucket"))
    member_signature = struct(F.min("node"), bit_xor(xxhash64("node"))).alias("company")
    buckets = (
        members.groupBy("bucket")
        .agg(count("*").alias("count"), member_signature)
        .filter("count > 1")
        .groupBy("count", "company")
        .agg(F.min("bucket").alias("bucket"))
    )
    return lookup(members, buckets.drop("company"), ["bucket"], "inner")


def _find_cliques(
    nodes: DataFrame, hot_buckets: DataFrame, threshold: float
) -> DataFrame:
    """Find near-duplicate cliques of any size without pairwise comparisons.

    Each vector is assigned to its largest bucket. Vectors within half the threshold angle of their
    group's centroid are guaranteed to be within the full angle of one another.
    """
    clique_id = F.max(struct("count", "bucket"))["bucket"].alias("clique")
    assigned = materialize(
        nodes.join(hot_buckets.groupBy("node").agg(clique_id), "node")
    )
    elements = assigned.select("clique", posexplode("vector").alias("axis", "part"))
    means = elements.groupBy("clique", "axis").agg(avg("part").alias("part"))
    centroid = sort_array(collect_list(struct("axis", "part")))["part"].alias("centre")
    min_similarity = math.cos(math.acos(threshold) / 2) + _CLIQUE_MARGIN

    def filter_near_centroid(batches):
        for batch in batches:
            centroids = padded(batch["centre"])
            with np.errstate(invalid="ignore"):
                products = l2_normalize_rows(
                    padded(batch["vector"], centroids.shape[1])
                ) * l2_normalize_rows(centroids)
            members = batch.filter(products.sum(axis=1) >= min_similarity)
            yield members["node"], members["copies"], members["clique"]

    with_centroids = lookup(
        assigned, means.groupBy("clique").agg(centroid), ["clique"], "inner"
    )
    return map_batches(
        with_centroids, filter_near_centroid, "node long, copies long, clique long"
    )


def _build_clique_links(cliques: DataFrame) -> DataFrame:
    """Link each member to its clique's minimum node, returned as ``root``.

    ``links`` is the number of input rows represented by the clique's other members.
    """
    stats = cliques.groupBy("clique").agg(
        F.min("node").alias("root"), F.sum("copies").alias("size")
    )
    n_links = col("size") - col("copies")
    return lookup(cliques, stats, ["clique"]).select(
        "node", "root", n_links.alias("links")
    )


def _verify_links(
    nodes: DataFrame,
    members: DataFrame,
    cliques: DataFrame,
    threshold: float,
    block_rows: int,
) -> DataFrame:
    """Verify candidate pairs by cosine similarity, excluding pairs within the same clique.

    Returns one row per tile and matched node, with its local ``root`` and the number of input rows
    it matches as ``links``.
    """
    members = materialize(
        lookup(members.drop("count"), cliques.drop("copies"), ["node"])
    )
    filter_lists = members.groupBy("node", "clique").agg(
        collect_list("bucket").alias("filters")
    )
    nodes = nodes.drop("label").join(filter_lists, "node")
    largest = (
        members.filter(col("clique").isNotNull())
        .groupBy("bucket", "clique")
        .count()
        .groupBy("bucket")
        .agg(F.max(struct("count", "clique"))["clique"].alias("largest"))
    )
    is_passive = coalesce(col("clique") == col("largest"), lit(False)).alias("passive")
    members = lookup(members, materialize(largest), ["bucket"]).select(
        "bucket", "node", is_passive
    )

    def compare_tiles(table: pa.Table, tiles):
        vectors = l2_normalize_rows(padded(table["vector"]))
        filters = flatten_lists(table["filters"])
        node, copies, bucket = (
            table[name].to_numpy() for name in ("node", "copies", "bucket")
        )
        clique = table["clique"].fill_null(-1).to_numpy()
        for left, right in tiles:
            is_match = (vectors[left] @ vectors[right].T >= threshold) & in_order(
                left, right
            )
            if is_match.any():
                is_match &= (clique[left, None] != clique[right]) | (clique[right] < 0)
                is_match &= ~_shares_earlier_bucket(
                    *filters, left, right, bucket[left.start]
                )
            if not is_match.any():
                continue
            src, dst = np.nonzero(is_match)
            src, dst = src + left.start, dst + right.start
            endpoints, inverse = np.unique(
                np.append(node[src], node[dst]), return_inverse=True
            )
            link_counts = np.bincount(
                inverse, np.append(copies[dst], copies[src])
            ).astype(np.int64)
            leaves, leaf_roots = build_spanning_stars(node[src], node[dst])
            roots = endpoints.copy()
            roots[np.searchsorted(endpoints, leaves)] = leaf_roots
            yield endpoints, roots, link_counts

    tiled = lookup(assign_tiles(members, block_rows), nodes, ["node"], "inner")
    return map_tiles(tiled, compare_tiles, "node long, root long, links long")


def _shares_earlier_bucket(
    filters: np.ndarray, offsets: np.ndarray, left: slice, right: slice, bucket: int
) -> np.ndarray:
    """Return a mask of the pairs that share a filter with an ID lower than ``bucket``.

    These pairs are counted in the earlier bucket instead, which avoids double counting.
    """
    sides = []
    for side in (left, right):
        counts = offsets[side.start + 1 : side.stop + 1] - offsets[side]
        filter_ids = filters[concat_ranges(offsets[side], counts)]
        sides.append(
            (np.repeat(np.arange(len(counts)), counts), filter_ids, len(counts))
        )
    shared_ids = np.intersect1d(sides[0][1], sides[1][1])
    shared_ids = shared_ids[shared_ids < bucket]
    indicators = []
    for rows, filter_ids, n_rows in sides:
        indicators.append(np.zeros((n_rows, len(shared_ids)), np.float32))
        is_shared = np.isin(filter_ids, shared_ids)
        indicators[-1][
            rows[is_shared], np.searchsorted(shared_ids, filter_ids[is_shared])
        ] = 1
    return indicators[0] @ indicators[1].T > 0
