"""Find the repeated edges of a corpus's De Bruijn graph and compact them into nonbranching paths.

Each word ``k``-gram is an edge, and each document is a walk. A repeated edge's ID (the ``name``
field) is the lowest global position at which it occurs, so the edges of a nonbranching path have
consecutive IDs. This avoids pointer chasing: paths end at the junctions where any walk enters or
leaves, and a single join splits all walks at those junctions.

Edges dominate the cost. Each is shuffled as 8 bytes, a hash and a position within an input *chunk*,
packed into blocks by chunk and hash bucket. Edges are deduplicated within each chunk before the
shuffle, so even a hot edge is sent once per chunk. Hashes can collide, so paths are only candidates
until their words are compared.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    octet_length,
    shiftright,
    sort_array,
    transform,
)
from xxhash import xxh3_64_intdigest

from playmart.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    slice_texts,
    encode_utf8,
)
from playmart.llm.tasks import ROW_KEY_TYPE, Columns, map_batches, map_groups
from playmart.operators.joins import lookup
from playmart.storage.scratch import materialize

_POSITION_BITS = 22
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_CHUNKS_PER_TASK = 1 << 18
_CHUNK_BYTES = 4 << 20
_EDGE_ID_RANGE_BITS = 10
_HASH_MULTIPLIER = 0x9E37_79B9_7F4A_7C15

# A shuffle block holds either edges for one bucket, or a chunk's local repeats and document list.
_DOCUMENTS_TYPE = f"array<struct<key: {ROW_KEY_TYPE}, at: long>>"
_SHUFFLE_BLOCK_SCHEMA = (
    f"bucket long, chunk long, data binary, documents {_DOCUMENTS_TYPE}"
)
_EDGE_RECORD_DTYPE = np.dtype([("place", "<u4"), ("name", "<i8")])


def find_repeated_paths(
    documents: DataFrame, k: int, bucket_bytes: int, hash_bits: int
) -> DataFrame:
    """Return the ``walks`` over repeated edges for each ``key`` whose ``text`` contains any.

    A walk is an ascending list of word positions. The edges starting from one position up to the
    next form a nonbranching path, which has the same endpoints wherever it occurs.
    """
    total_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets = total_bytes // bucket_bytes + 1

    def emit_blocks(batches):
        chunk_ids = count(TaskContext.get().partitionId() * _CHUNKS_PER_TASK)
        for batch in batches:
            for rows in slice_texts(batch["text"], _CHUNK_BYTES):
                yield from _build_shuffle_blocks(
                    batch[rows], chunk_ids, k, n_buckets, hash_bits
                )

    # Sort so that a retried task produces the same chunks regardless of input row order.
    blocks = map_batches(
        documents.sortWithinPartitions("key"), emit_blocks, _SHUFFLE_BLOCK_SCHEMA
    )
    id_blocks = map_groups(
        blocks, "bucket", _assign_repeated_edge_ids, _SHUFFLE_BLOCK_SCHEMA
    )
    walks = map_groups(
        id_blocks,
        "chunk",
        _assemble_walks,
        f"key {ROW_KEY_TYPE}, at long, head long, end long",
    )
    return _split_at_junctions(materialize(walks))


def _build_shuffle_blocks(
    batch: pa.RecordBatch,
    chunk_ids: Iterator[int],
    k: int,
    n_buckets: int,
    hash_bits: int,
) -> Iterator[Columns]:
    words = [
        np.fromiter(map(xxh3_64_intdigest, t.split()), np.uint64)
        for t in encode_utf8(batch["text"])
    ]
    offsets = lengths_to_offsets(list(map(len, words)))
    starts = concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - k + 1, 0))
    words = np.concatenate([*words, np.zeros(k, np.uint64)])

    bounds = run_offsets(starts >> _POSITION_BITS)
    for start, stop, chunk_id in zip(bounds, bounds[1:], chunk_ids):
        base = starts[start] & ~_POSITION_MASK
        positions = starts[start:stop] & _POSITION_MASK
        hashes = (
            _hash_edges(words[base : base + positions[-1] + k], k)
            & -1 << 64 - hash_bits
        )
        edges = np.sort(hashes[positions] & ~_POSITION_MASK | positions)
        positions = edges & _POSITION_MASK
        hashes = hashes[positions]
        runs = run_offsets(hashes)

        bucket = ((hashes[runs[:-1]] & _POSITION_MASK) % n_buckets).astype(
            np.min_scalar_type(n_buckets)
        )
        order = np.argsort(bucket, kind="stable")
        block_offsets = run_offsets(bucket[order])
        data = to_binary_array(edges[runs[order]], block_offsets)
        yield bucket[order[block_offsets[:-1]]], [chunk_id] * len(data), data, [
            None
        ] * len(data)

        dup_idx = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
        repeats = _pack_edge_records(
            positions[dup_idx], positions[runs[np.searchsorted(runs, dup_idx) - 1]]
        )
        docs = pa.StructArray.from_arrays(
            [batch["key"], offsets[:-1] - base], ["key", "at"]
        )
        yield [~chunk_id], [chunk_id], [repeats.tobytes()], to_list_array(
            docs, [0, len(docs)]
        )


def _hash_edges(word_hashes: np.ndarray, k: int) -> np.ndarray:
    """Compute a polynomial hash of each ``k``-gram by repeatedly doubling the window width."""
    hashes, width = word_hashes, 1
    for bit in f"{k:b}"[1:]:
        hashes = (
            hashes[:-width] * np.uint64(pow(_HASH_MULTIPLIER, width, 1 << 64))
            + hashes[width:]
        )
        width *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_HASH_MULTIPLIER) + word_hashes[width:]
            width += 1
    return hashes.view(np.int64)


def _assign_repeated_edge_ids(blocks: pa.Table) -> Columns:
    """Assign IDs to the edges that occur more than once in this bucket, grouped by source chunk."""
    if blocks["bucket"][0].as_py() < 0:
        return blocks.columns
    data, offsets = flatten_bytes(blocks["data"].combine_chunks())
    edges = np.frombuffer(data, np.int64)
    order = np.argsort(edges)
    runs = run_offsets(edges[order] >> _POSITION_BITS)
    repeated = np.flatnonzero(np.diff(runs) > 1)
    counts = runs[repeated + 1] - runs[repeated]
    indices = order[concat_ranges(runs[repeated], counts)]

    chunk_ids = blocks["chunk"].to_numpy()[
        np.searchsorted(offsets, 8 * indices, side="right") - 1
    ]
    global_pos = chunk_ids << _POSITION_BITS | edges[indices] & _POSITION_MASK
    edge_ids = np.repeat(
        np.minimum.reduceat(global_pos, lengths_to_offsets(counts)[:-1]), counts
    )
    order = np.argsort(global_pos)
    bounds = run_offsets(chunk_ids[order])
    data = to_binary_array(
        _pack_edge_records(global_pos[order] & _POSITION_MASK, edge_ids[order]), bounds
    )
    return [None] * len(data), chunk_ids[order[bounds[:-1]]], data, [None] * len(data)


def _assemble_walks(blocks: pa.Table) -> Columns:
    """Return a chunk's runs of consecutive edge IDs.

    Each run has a document key, a word position, a first edge ID and an exclusive end ID.
    """
    has_documents = blocks["documents"].is_valid().to_numpy()
    assigned, repeats = (
        np.frombuffer(
            b"".join(blocks["data"].filter(mask).to_pylist()), _EDGE_RECORD_DTYPE
        )
        for mask in (~has_documents, has_documents)
    )
    edge_ids = np.full(
        max(rows["place"].max(initial=0) for rows in (assigned, repeats)) + 1, -1
    )
    edge_ids[repeats["name"]] = (
        blocks["chunk"][0].as_py() << _POSITION_BITS | repeats["name"]
    )
    edge_ids[assigned["place"]] = assigned["name"]
    edge_ids[repeats["place"]] = edge_ids[repeats["name"]]

    positions = np.flatnonzero(edge_ids >= 0)
    edge_ids = edge_ids[positions]
    indices = np.arange(len(positions))
    runs = run_offsets(
        positions - indices, edge_ids - indices, edge_ids >> _EDGE_ID_RANGE_BITS
    )
    positions = positions[runs[:-1]]
    head_ids = edge_ids[runs[:-1]]
    keys, offsets = blocks["documents"].filter(has_documents)[0].values.flatten()
    row = np.searchsorted(offsets.to_numpy(), positions, side="right") - 1
    return (
        keys.take(row),
        positions - offsets.to_numpy()[row],
        head_ids,
        head_ids + np.diff(runs),
    )


def _split_at_junctions(walks: DataFrame) -> DataFrame:
    """Split each walk wherever any walk starts or ends.

    A walk stays within one range of 1024 edge IDs, which bounds the size of each junction list.
    """
    walks = walks.withColumn("stretch", shiftright("head", _EDGE_ID_RANGE_BITS))
    junctions = (
        walks.select("stretch", explode(array("head", "end")).alias("name"))
        .groupBy("stretch")
        .agg(sort_array(collect_set("name")).alias("junctions"))
    )
    walk_junctions = F.filter("junctions", lambda x: x.between(col("head"), col("end")))
    splits = transform(
        walk_junctions, lambda x: (x - col("head") + col("at")).cast("int")
    )
    joined = lookup(walks, junctions, ["stretch"], "inner")
    return joined.groupBy("key").agg(collect_set(splits).alias("walks"))


def _pack_edge_records(positions: np.ndarray, edge_ids: np.ndarray) -> np.ndarray:
    records = np.empty(len(positions), _EDGE_RECORD_DTYPE)
    records["place"], records["name"] = positions, edge_ids
    return records
