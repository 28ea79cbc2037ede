"""Test substring deduplication against a brute-force reference that tracks every word window."""

import random

import pytest

from playmart.llm import queries
from playmart.llm.de_bruijn import find_repeated_paths
from playmart.llm.statements import SUBSTRING_DEDUP_SQL
from playmart.llm.substrings import remove_duplicate_substrings
from playmart.llm.tasks import row_key
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def reference_substring_removal(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, removed_positions = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        results[doc_id, text] = (
            doc_id,
            len(words),
            len(removed_positions),
            remaining_words,
        )
    return [results[row] for row in rows]


@pytest.mark.parametrize(("window", "hash_bits"), [(20, 64), (5, 24)])
def test_overlapping_duplicates_match_brute_force_despite_hash_collisions(
    spark, window, hash_bits
):
    rng = random.Random(1)
    passage = generate_text(1, 3000).split()
    rows = make_edge_case_rows() + [
        (50, "a " * 5000),
        (51, "a b c\n" * 400),
        (52, " ".join(passage)),
    ]
    for doc_id in range(10, 90):
        starts = [rng.randrange(2900) for _ in range(3)]
        excerpts = [
            " ".join(passage[start : start + rng.choice([4, 5, 19, 20, 21, 70])])
            for start in starts
        ]
        rows += [
            (doc_id * 7, "\t".join(excerpts)),
            (1000 + doc_id, generate_text(doc_id, 80, vocabulary=4)),
        ]
    rows += [(2000 + i, " ".join(passage[:1500])) for i in range(30)]
    actual = remove_duplicate_substrings(
        documents(spark, rows), window, 100_000, hash_bits
    ).collect()
    actual = [(*row[:3], row.text.encode().split()) for row in actual]
    assert_same_rows(actual, reference_substring_removal(rows, window))


def test_splits_walks_at_branching_nodes(spark):
    input_df = documents(
        spark, [(1, "a b c d e f g"), (2, "x c d e y"), (3, "a b c d e f g")]
    )
    paths_df = find_repeated_paths(
        input_df.select(row_key().alias("key"), "text"), 2, 1000, 64
    )
    expected = [(1, [[0, 2, 4, 6]]), (2, [[1, 3]]), (3, [[0, 2, 4, 6]])]
    assert_same_rows(paths_df.select("key.doc_id", "walks"), expected)


@pytest.mark.parametrize("rows", [[], [(1, " a b\tc\n\nd a b c  e\n")]])
def test_preserves_whitespace_in_remaining_text(spark, rows):
    expected = [(1, 8, 3, " a b\tc\n\nd e\n")][: len(rows)]
    assert_same_rows(
        remove_duplicate_substrings(documents(spark, rows), window=3), expected
    )


def test_corpus_deduplication_matches_reference_sql(spark, small_source):
    result_df = queries.texts_without_repeats(spark, small_source)
    assert_matches_sql(result_df, small_source, SUBSTRING_DEDUP_SQL)
