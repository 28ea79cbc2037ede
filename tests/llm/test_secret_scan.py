"""Tests for pattern-based and tagger-based secret detection. All credentials here are fake."""

from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from playmart.llm import queries
from playmart.llm.crf import viterbi
from playmart.llm.secret_examples import (
    generate_hard_negative,
    generate_synthetic_secret,
)
from playmart.llm.secret_scan import (
    detect_spans,
    find_secrets,
    fit_tagger,
    pattern_spans,
    redact_secrets,
    build_training_examples,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, read_table_rows


@pytest.fixture(scope="module")
def tagger(spark, small_source):
    return fit_tagger(
        build_training_examples(spark.read.parquet(f"{small_source}/documents.parquet"))
    )


@pytest.fixture(scope="module")
def unseen_texts(large_source):
    texts = [
        text for (text,) in read_table_rows(large_source, "documents", "text")[-3000:]
    ]
    return [text for text in texts if not pattern_spans(text)]


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("é API_KEY' : \"abc.12 x", [("assign", 14, 20)]),
        ("token=token secret=abcde", []),
        ("token=token :abcdefgh", []),
        ("\u017fecret=abcdefgh to\u212aen=abcdefgh password\t=abcdefgh", []),
        ("AKIA" + "B" * 15 + " xAKIA" + "7" * 16, [("access", 21, 41)]),
        ("a" * 23 + " passwd=" + "0f" * 12, [("assign", 31, 55), ("hex", 31, 55)]),
    ],
)
def test_pattern_boundary_cases(text, spans):
    assert pattern_spans(text) == spans


@pytest.mark.parametrize("seed", range(30))
def test_viterbi_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    emissions = rng.normal(size=(12, 3)) * 3 + [seed % 4, 0, 0]
    transitions = rng.normal(size=(3, 3))
    chain_ids = np.repeat([0, 1, 2], [6, 1, 5])

    def find_best_tags(chain_emissions):
        def score_tags(tags):
            return (
                chain_emissions[range(len(tags)), tags].sum()
                + transitions[[0, *tags], [*tags, 0]].sum()
            )

        return max(product(range(3), repeat=len(chain_emissions)), key=score_tags)

    expected = [
        tag
        for chain_id in range(3)
        for tag in find_best_tags(emissions[chain_ids == chain_id])
    ]
    assert viterbi(emissions, transitions, chain_ids).tolist() == expected


def test_tagger_detects_new_secrets_in_unseen_texts(tagger, unseen_texts):
    rng, texts, expected_spans = Random(99), [], []
    for text in unseen_texts[:1000]:
        prefix, secret, suffix = generate_synthetic_secret(rng)
        head = text[: text.find(" ", len(text) // 2) + 1]
        texts.append(f"{head}{prefix}{secret}{suffix} {text[len(head) :]}")
        expected_spans.append((len(head + prefix), len(head + prefix + secret)))

    def compute_recall(detected_spans):
        return np.mean(
            [
                span in [s[1:] for s in spans]
                for span, spans in zip(expected_spans, detected_spans)
            ]
        )

    assert compute_recall(detect_spans(pa.array(texts), tagger)) > 0.95
    assert compute_recall(map(pattern_spans, texts)) < 0.4


def test_low_false_positive_rate_on_clean_texts_and_hard_negatives(
    tagger, unseen_texts
):
    assert not any(detect_spans(pa.array(unseen_texts), tagger))
    rng = Random(98)
    texts = [
        f"{text} {generate_hard_negative(rng)} {text}" for text in unseen_texts[:1000]
    ]
    assert sum(map(bool, detect_spans(pa.array(texts), tagger))) <= 10


def test_redacts_only_secrets_and_preserves_edge_case_rows(spark, tagger):
    secret_row = (30, "字 token=" + "0f" * 12 + "Z and ghp_" + "aB3xY7" * 6 + " end")
    input_df = documents(spark, [*make_edge_case_rows(), secret_row])
    spans_by_doc = {
        row.doc_id: row.spans
        for row in find_secrets(input_df, tagger).collect()
        if row.spans != []
    }
    assert spans_by_doc == {30: [("assign", 8, 33), ("hex", 8, 32), ("tagged", 38, 78)]}
    redacted_df = redact_secrets(input_df, tagger, "#")
    assert redacted_df.columns == input_df.columns
    assert_same_rows(
        redacted_df.select("doc_id", "text"),
        [*make_edge_case_rows(), (30, "字 token=# and # end")],
    )


def test_falls_back_to_patterns_without_training_documents(spark):
    tagger = fit_tagger(build_training_examples(documents(spark, [])))
    assert find_secrets(documents(spark, []), tagger).collect() == []
    detected_spans = detect_spans(pa.array([None, "", "secret:abcdef x"]), tagger)
    assert detected_spans == [[], [], [("assign", 7, 13)]]
    assert detect_spans(pa.array([""]), tagger) == [[]]


def test_corpus_findings_are_consistent_with_pattern_matches(spark, small_source):
    texts = dict(read_table_rows(small_source, "documents", "doc_id", "text"))
    findings = queries.secret_findings(spark, small_source).collect()
    assert len(findings) == len(texts) and any(row.spans for row in findings)
    for row in findings:
        matches = pattern_spans(texts[row.doc_id], whole_matches=True)
        spans = [":".join(map(str, span)) for span in matches]
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert set(spans) <= set(row.spans.split(",")) and bool(spans) == bool(
            row.spans
        )


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    # These credentials are fake.
    text = "😀 Api_Key = '" + "0f" * 12 + "' token=short AKIA" + "7" * 16
    documents(spark, [(1, text), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    findings_df = queries.secret_findings(spark, str(tmp_path)).drop("spans")
    digest = sha256(b"assign:2:37,hex:13:37,access:51:71").hexdigest()
    assert_same_rows(
        findings_df, [(1, 1, 1, 1, digest), (2, 0, 0, 0, sha256().hexdigest())]
    )
