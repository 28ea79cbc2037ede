"""Exact substring deduplication: keep only the first occurrence of each long word sequence."""

import re
from hashlib import sha256
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, struct

from playmart.llm.arrays import slice_texts, encode_utf8
from playmart.llm.bitmap import broadcast_bitmap, contains
from playmart.llm.de_bruijn import find_repeated_paths
from playmart.llm.tasks import (
    ROW_KEY_TYPE,
    select_ids_and_texts,
    map_batches,
    releasing_shuffles,
    row_key,
)
from playmart.operators.joins import lookup, union_all
from playmart.storage.scratch import materialize

_SLICE_BYTES = 8 << 20
_PREFILTER_BITS = 26
_WORD_AND_SPACE = re.compile(rb"\S+\s*")


def remove_duplicate_substrings(
    documents: DataFrame,
    window: int = 20,
    bucket_bytes: int = 6 << 20,
    hash_bits: int = 64,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed`` and the deduplicated ``text`` for each row.

    A word and its trailing whitespace are removed if it is part of ``window`` consecutive words
    that also occur earlier, under a smaller ID or in the same text. Windows are evaluated on the
    original input. Hashes only identify candidates: the occurrences of each De Bruijn graph path
    are extracted and compared by SHA-256, and the first of each distinct word sequence is kept.

    Null text is treated as empty. Rows with the same ID and text count as one document, and each
    gets its result. Different texts with the same ID are ordered by hash, and null IDs sort last.
    Other columns are ignored. A task compares edges for about ``bucket_bytes`` of text at a time.
    """
    if window < 2:
        raise ValueError("a window has at least two words")
    keyed_df = select_ids_and_texts(documents).select(row_key().alias("key"), "text")
    with releasing_shuffles(documents.sparkSession):
        paths_df = materialize(
            find_repeated_paths(keyed_df, window, bucket_bytes, hash_bits)
        )
        candidates_df, passthrough_df = _prefilter_candidates(keyed_df, paths_df)
        first_spans_df = _find_first_occurrences(
            lookup(candidates_df, paths_df, ["key"], "inner"), window
        )
        annotated_df = lookup(
            candidates_df,
            materialize(paths_df.join(first_spans_df, "key", "left")),
            ["key"],
        )

    def deduplicate_batches(batches):
        for batch in batches:
            for chunk in slice_texts(batch["text"], _SLICE_BYTES):
                annotations = zip(
                    batch["walks"][chunk].to_pylist(),
                    batch["firsts"][chunk].to_pylist(),
                )
                records = zip(encode_utf8(batch["text"][chunk]), annotations)
                results = (
                    _remove_duplicate_windows(text, *annotation, window)
                    for text, annotation in records
                )
                yield batch["key"][chunk].field("doc_id"), *map(list, zip(*results))

    schema = "doc_id long, n_words long, n_removed long, text string"
    return map_batches(
        union_all([annotated_df, passthrough_df]), deduplicate_batches, schema
    )


def _prefilter_candidates(
    df: DataFrame, paths_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that may have repeated paths and the rest, which need no shuffle."""
    bitmap = broadcast_bitmap(paths_df, col("key.content"), _PREFILTER_BITS)

    @arrow_udf("boolean")
    def is_candidate(content_hashes: pa.Array) -> pa.Array:
        return pa.array(contains(bitmap.value, content_hashes.to_numpy()))

    return df.filter(is_candidate("key.content")), df.filter(
        ~is_candidate("key.content")
    )


def _find_first_occurrences(df: DataFrame, window: int) -> DataFrame:
    """Return each document's ranges of start offsets for windows with no earlier occurrence."""

    def hash_paths(batches):
        for batch in batches:
            for chunk in slice_texts(batch["text"], _SLICE_BYTES):
                sorted_batch = batch[chunk].sort_by("key")
                first_seen = {}
                texts, walks = (
                    encode_utf8(sorted_batch["text"]),
                    sorted_batch["walks"].to_pylist(),
                )
                for row, words in enumerate(map(bytes.split, texts)):
                    for start, end in (
                        path
                        for boundaries in sorted(walks[row])
                        for path in pairwise(boundaries)
                    ):
                        digest = sha256(
                            b" ".join(words[start : end + window - 1])
                        ).digest()
                        first_seen.setdefault(digest, (row, [start, end]))
                row_idx, spans = map(list, zip(*first_seen.values()))
                yield list(first_seen), sorted_batch["key"].take(row_idx), spans

    digests_df = map_batches(
        df, hash_paths, f"wording binary, key {ROW_KEY_TYPE}, span array<int>"
    )
    first_spans_df = digests_df.groupBy("wording").agg(
        F.min(struct("key", "span")).alias("first")
    )
    return first_spans_df.groupBy("first.key").agg(
        collect_list("first.span").alias("firsts")
    )


def _remove_duplicate_windows(
    text: bytes, walks: list | None, first_spans: list | None, window: int
) -> tuple[int, int, bytes]:
    n_words = len(text.split())
    if not walks:
        return n_words, 0, text
    is_duplicate_start = np.zeros(n_words, bool)
    for boundaries in walks:
        is_duplicate_start[boundaries[0] : boundaries[-1]] = True
    for start, end in first_spans or ():
        is_duplicate_start[start:end] = False
    prefix_sums = np.concatenate(
        [np.zeros(window, np.int64), np.cumsum(is_duplicate_start)]
    )
    keep_mask = prefix_sums[window:] == prefix_sums[:-window]
    indent = text[: len(text) - len(text.lstrip())]
    deduped_text = indent + b"".join(
        compress(_WORD_AND_SPACE.findall(text), keep_mask.tolist())
    )
    return n_words, n_words - int(keep_mask.sum()), deduped_text
