"""Approximate nearest neighbour search by Euclidean distance, using a sharded graph index."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from playmart.llm.arrays import (
    flatten_lists,
    to_list_array,
    to_matrix,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from playmart.llm.pruned_graph import beam_search, build_edges, select_entry_points
from playmart.llm.tasks import (
    arrow_schema,
    to_arrow_table,
    map_groups,
    ship_library,
    get_shuffle_partitions,
)
from playmart.llm.vectors import select_ids_and_vectors, padded
from playmart.operators.rows import top_k_per_group
from playmart.storage.scratch import materialize

_QUERY_BATCH_SIZE = 256
_MAX_COORDINATE = 1e15


def build_index(
    embeddings: DataFrame,
    shard_rows: int = 8192,
    degree: int = 32,
    beam_width: int = 48,
    relax: float = 1.2,
) -> DataFrame:
    """Build and materialize a graph index with columns ``shard, node, vec_ids, vector, edges``.

    Rows are hash-partitioned into shards, so clusters do not cause skew. Within a shard, identical
    vectors share a node. Rows are dropped if their id is null, or their vector is null, zero or
    contains a null or non-finite value. Rows are deduplicated; other columns are ignored.
    """
    if degree < 4 or relax < 1:
        raise ValueError("the degree must be at least 4, and relax at least 1")
    valid_df = _get_valid_embeddings(embeddings)
    num_shards = valid_df.count() // shard_rows + 1

    def build_shard(shard: pa.Table):
        vectors, first_idx, node_ids = np.unique(
            padded(shard["vector"]), axis=0, return_index=True, return_inverse=True
        )
        ids = shard["vec_id"].to_numpy()
        edges = build_edges(
            _normalise_to_float32(vectors, vectors), degree, beam_width, relax
        )
        return (
            shard["shard"].take(first_idx),
            np.arange(len(vectors)),
            to_list_array(
                ids[np.lexsort([ids, node_ids])],
                lengths_to_offsets(np.bincount(node_ids)),
            ),
            shard["vector"].take(first_idx),
            to_list_array(edges.ravel(), np.arange(len(edges) + 1) * degree),
        )

    sharded_df = valid_df.withColumn(
        "shard", pmod(xxhash64("vec_id", "vector"), lit(num_shards))
    )
    vector_ddl = valid_df.select("vector").schema.toDDL()
    schema = (
        f"shard long, node int, vec_ids array<long>, {vector_ddl}, edges array<int>"
    )
    return materialize(map_groups(sharded_df, "shard", build_shard, schema))


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    beam_width: int = 128,
    block_rows: int = 20_000,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours: ``query_id, rank, vec_id, score``.

    Every query block searches every shard with a beam of ``beam_width`` nodes, which are reranked
    by exact distance in double precision; ties go to the smaller id. Rows with the query's own id
    are excluded. Queries are filtered and deduplicated like indexed rows, and different vectors
    with the same id are searched separately. Shorter vectors are zero-padded.
    """
    ship_library(index.sparkSession)
    queries = _get_valid_embeddings(queries)
    num_blocks = queries.count() // block_rows + 1
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    ddl = "query_id long, query_key long, vec_id long, score double"
    schema = arrow_schema(ddl)

    def search_cogroup(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = (
            _search_shard(shard, block, k, beam_width)
            if len(shard) and len(block)
            else ()
        )
        return pa.concat_tables(
            [
                schema.empty_table(),
                *(to_arrow_table(batch, schema) for batch in results),
            ]
        )

    def replicate_and_group(df: DataFrame, replica_col: str, num_replicas: int):
        replica_ids = explode(
            sequence(lit(0).cast("long"), lit(num_replicas - 1).cast("long"))
        )
        replicated_df = df.withColumn(replica_col, replica_ids).repartition(
            get_shuffle_partitions(df), "shard", "block"
        )
        return replicated_df.groupBy("shard", "block")

    queries = queries.withColumn("query_key", xxhash64("vec_id", "vector"))
    queries = queries.withColumn("block", pmod("query_key", lit(num_blocks)))
    cogrouped = replicate_and_group(index, "block", num_blocks).cogroup(
        replicate_and_group(queries, "shard", num_shards)
    )
    order = [col("score"), col("vec_id")]
    top_k_df = top_k_per_group(
        cogrouped.applyInArrow(search_cogroup, ddl), ["query_id", "query_key"], order, k
    )
    return top_k_df.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _get_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    return materialize(select_ids_and_vectors(embeddings).dropna().distinct())


def _search_shard(shard: pa.Table, block: pa.Table, k: int, beam_width: int):
    shard = shard.sort_by("node")
    queries = padded(block["vector"])
    vectors = padded(shard["vector"], queries.shape[1])
    queries = np.pad(queries, [(0, 0), (0, vectors.shape[1] - queries.shape[1])])
    points = _normalise_to_float32(vectors, vectors)
    edges = to_matrix(shard["edges"])
    entry_points, (ids, id_offsets) = select_entry_points(points), flatten_lists(
        shard["vec_ids"]
    )
    query_ids = block["vec_id"].to_numpy()
    query_keys = block["query_key"].to_numpy()

    for start in range(0, len(block), _QUERY_BATCH_SIZE):
        query_batch = _normalise_to_float32(
            queries[start : start + _QUERY_BATCH_SIZE], vectors
        )
        beams, _ = beam_search(
            points, edges, entry_points, query_batch, max(beam_width, k + 1)
        )
        query_idx, beam_idx = np.nonzero(beams < len(points))
        query_idx, node_ids = start + query_idx, beams[query_idx, beam_idx]
        distances = np.linalg.norm(vectors[node_ids] - queries[query_idx], axis=1)

        # Only a node's k smallest ids can reach the top k; take one extra in case of a self-match.
        counts = np.minimum(np.diff(id_offsets)[node_ids], k + 1)
        candidate_ids = ids[concat_ranges(id_offsets[node_ids], counts)]
        query_idx = np.repeat(query_idx, counts)
        distances = np.repeat(distances, counts)
        order = np.lexsort([candidate_ids, distances, query_idx])
        order = order[candidate_ids[order] != query_ids[query_idx[order]]]
        bounds = run_offsets(query_idx[order])
        top_k = order[concat_ranges(bounds[:-1], np.minimum(np.diff(bounds), k))]
        yield query_ids[query_idx[top_k]], query_keys[query_idx[top_k]], candidate_ids[
            top_k
        ], distances[top_k]


def _normalise_to_float32(vectors: np.ndarray, shard_vectors: np.ndarray) -> np.ndarray:
    """Centre and scale vectors for graph search, using the shard's median and median spread."""
    centre = np.median(shard_vectors, axis=0)
    scale = np.median(np.abs(shard_vectors - centre).max(axis=1)) or 1.0
    return np.clip(
        (vectors - centre) / scale, -_MAX_COORDINATE, _MAX_COORDINATE
    ).astype(np.float32)
