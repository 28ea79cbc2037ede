"""SimHash near-duplicate detection, comparing only fingerprints that share an anchor bucket."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from xxhash import xxh64_intdigest

from playmart.llm.anchors import ANCHOR_BITS, find_anchors_within, find_nearest_anchors
from playmart.llm.arrays import slice_texts, encode_utf8
from playmart.llm.bitmap import broadcast_bitmap, contains
from playmart.llm.components import build_spanning_stars, with_components
from playmart.llm.tasks import ROW_KEY_TYPE, select_ids_and_texts, map_batches, row_key
from playmart.llm.tiles import map_tiles, assign_tiles
from playmart.operators.joins import lookup
from playmart.operators.rows import first_row_per_group
from playmart.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_HASH_SEED = 42
_SLICE_BYTES = 4 << 20
_SHINGLE_BATCH_SIZE = 65_535
_FINGERPRINT_BATCH_SIZE = 1024


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, a 64-bit ``fingerprint`` and ``component_id`` for each row.

    Every pair of fingerprints within Hamming distance ``max_distance`` is linked; none is missed.
    The component ID is the smallest ID in the connected component, or null if all its IDs are null.
    Null texts and texts without words have fingerprint 0 and are linked as usual. Duplicate rows
    are all returned, and sharing an ID does not by itself link rows. Other columns are ignored.
    """
    fingerprints_df = _compute_fingerprints(documents, shingle_words)
    clusters_df = _cluster_fingerprints(fingerprints_df, max_distance, block_rows)
    return lookup(fingerprints_df, clusters_df, ["node"], "inner").select(
        "key.doc_id",
        col("node").alias("fingerprint"),
        col("component.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = 1024,
) -> DataFrame:
    """Keep exactly one row per cluster, with all columns, choosing the smallest ID (nulls last)."""
    clusters_df = _cluster_fingerprints(
        _compute_fingerprints(documents, shingle_words), max_distance, block_rows
    )
    canonical_keys_df = clusters_df.filter(col("label") == col("component")).select(
        col("label").alias("key")
    )
    # Cast to the exact type of the stored keys so that the window and the join share one shuffle.
    keyed_df = documents.select(
        struct("*").alias("row"), row_key().cast(ROW_KEY_TYPE).alias("key")
    )
    return (
        first_row_per_group(keyed_df, ["key"], [col("key")])
        .join(canonical_keys_df, "key", "semi")
        .select("row.*")
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bitwise majority of the word shingles' XXH64 hashes.

    ASCII letters are lower-cased. A text shorter than one shingle is treated as a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    n_shingles = len(words) - width + 1
    for _ in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(
            np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64).view("u1")
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > n_shingles).view(np.int64).item()


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batches(batches):
        for batch in batches:
            for chunk in slice_texts(batch["text"], _SLICE_BYTES):
                fingerprints = [
                    fingerprint(text, shingle_words)
                    for text in encode_utf8(batch["text"][chunk])
                ]
                yield batch["key"][chunk], fingerprints, find_nearest_anchors(
                    np.array(fingerprints, np.int64)
                )

    keyed_df = select_ids_and_texts(documents).select(row_key().alias("key"), "text")
    return materialize(
        map_batches(
            keyed_df, fingerprint_batches, f"key {ROW_KEY_TYPE}, node long, home int"
        )
    )


def _cluster_fingerprints(
    fingerprints_df: DataFrame, max_distance: int, block_rows: int
) -> DataFrame:
    """Return each distinct fingerprint with its minimum row key and that of its component."""
    nodes_df = materialize(
        fingerprints_df.groupBy("node").agg(F.min("key").alias("label"))
    )
    anchor_bitmap = broadcast_bitmap(fingerprints_df, col("home"), ANCHOR_BITS)

    def assign_buckets(batches):
        """Emit only the buckets needed to compare a pair at the larger of its nearest anchors."""
        for batch in batches:
            for start in range(0, len(batch), _FINGERPRINT_BATCH_SIZE):
                fingerprints = batch["node"][
                    start : start + _FINGERPRINT_BATCH_SIZE
                ].to_numpy()
                row_idx, anchors = find_anchors_within(fingerprints, max_distance)
                nearest = find_nearest_anchors(fingerprints)[row_idx]
                keep_idx = np.flatnonzero(
                    (anchors >= nearest) & contains(anchor_bitmap.value, anchors)
                )
                yield anchors[keep_idx], fingerprints[row_idx[keep_idx]], anchors[
                    keep_idx
                ] != nearest[keep_idx]

    def find_edges(table: pa.Table, tiles):
        fingerprints = table["node"].to_numpy()
        bits = fingerprints.view(np.uint64)
        for left, right in tiles:
            distance = np.bitwise_count(bits[left, None] ^ bits[right])
            left_idx, right_idx = np.nonzero(
                (distance <= max_distance) & (distance > 0)
            )
            if len(left_idx):
                yield build_spanning_stars(
                    fingerprints[left][left_idx], fingerprints[right][right_idx]
                )

    buckets_df = map_batches(
        nodes_df.select("node"),
        assign_buckets,
        "bucket int, node long, passive boolean",
    )
    edges_df = map_tiles(
        assign_tiles(materialize(buckets_df), block_rows),
        find_edges,
        "node long, root long",
    )
    return with_components(nodes_df, edges_df)
