"""Test the lattice against brute-force segmentation, and language ID on held-out documents."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from playmart.llm import queries
from playmart.llm.arrays import flatten_bytes
from playmart.llm.language import fit_languages, identify_languages, keep_identified
from playmart.llm.lattice import Lattice, Vocabulary
from tests.llm.corpus import documents, make_edge_case_rows, read_table_rows

VOCABULARY = [
    *(bytes([byte]) for byte in range(256)),
    b"ab",
    b"ba",
    b"aba",
    b"abab",
    b"bbbb",
]


def enumerate_segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(VOCABULARY):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


def test_likelihoods_and_posteriors_match_brute_force():
    words = [b"a", b"ababab", b"bbbbbab", b"\xc3\xa9ba", b"ab"]
    probs = np.random.default_rng(0).dirichlet(np.ones(len(VOCABULARY)), 2).T
    lattice = Lattice(Vocabulary(VOCABULARY), *flatten_bytes(pa.array(words)))
    likelihoods = np.array(
        [
            sum(
                probs[piece_ids].prod(axis=0)
                for piece_ids in enumerate_segmentations(w)
            )
            for w in words
        ]
    )
    assert lattice.log_likelihoods(np.log(probs[lattice.pieces])) == pytest.approx(
        np.log(likelihoods)
    )

    expected = np.zeros(len(VOCABULARY))
    for word, likelihood in zip(words, likelihoods[:, 0]):
        for piece_ids in enumerate_segmentations(word):
            np.add.at(expected, piece_ids, probs[piece_ids, 0].prod() / likelihood)
    posteriors = lattice.edge_posteriors(np.log(probs[lattice.pieces, 0]))
    assert np.bincount(lattice.pieces, posteriors, len(VOCABULARY)) == pytest.approx(
        expected
    )


def test_identifies_language_of_held_out_documents(spark, small_source):
    labels = dict(read_table_rows(small_source, "documents", "doc_id", "lang"))
    predictions = queries.document_languages(spark, small_source).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert all(0.25 <= row.score <= 1 for row in predictions)
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.98
    )


def test_handles_edge_case_rows(spark):
    training_rows = [
        (1, "the cat sat", "en"),
        (2, "der Hund", "de"),
        (3, None, "fr"),
        (4, "x", None),
    ]
    model = fit_languages(
        documents(spark, training_rows * 2, ", lang string"), rounds=1
    )
    assert model.languages == ["de", "en"]
    rows = make_edge_case_rows() + [
        (20, "12 + 3!"),
        (21, "THE CAT"),
        (22, "hund" * 20_000),
        (23, "字"),
    ]
    input_df = documents(spark, rows)
    predictions = identify_languages(input_df, model).collect()
    results = {row.doc_id: (row.lang_pred, round(row.score, 2)) for row in predictions}
    assert len(predictions) == len(rows)
    assert [results[doc_id] for doc_id in (1, 2, 3, 20)] == [("und", 0)] * 4
    assert (results[21], results[22]) == (("en", 1), ("de", 1))
    identified_rows = keep_identified(
        input_df.filter("doc_id BETWEEN 20 AND 23"), model
    ).collect()
    assert sorted((row.doc_id, row.score) for row in identified_rows) == [
        (21, "extra"),
        (22, "extra"),
    ]


def test_predicts_undetermined_without_training_labels(spark):
    empty_df = documents(spark, [], ", lang string")
    model = fit_languages(empty_df)
    assert identify_languages(empty_df, model).collect() == []
    assert (
        identify_languages(documents(spark, [(1, "text")]), model).first().lang_pred
        == "und"
    )
