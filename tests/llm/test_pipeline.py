"""End-to-end tests that each corpus pipeline stage processes the previous stage's output."""

from collections import Counter

import corpus_pipeline
from playmart.llm.secret_scan import pattern_spans
from playmart.operators.rows import create_literal_df
from playmart.storage.scratch import materialize
from tests.llm.corpus import (
    make_edge_case_rows,
    plain_ids,
    read_table_rows,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_cleans_mixes_and_packs_corpus_with_edge_cases(spark, small_source):
    source_rows = read_table_rows(
        small_source, "documents", "doc_id", "text", "lang", "source", "n_chars"
    )
    edge_case_rows = [
        (i and i + 5000, text and text[:9000], None, None, None)
        for i, text in make_edge_case_rows()
    ]
    docs_df = with_conflicting_columns(
        create_literal_df(spark, source_rows + source_rows[:5] + edge_case_rows, SCHEMA)
    )
    stage_outputs, input_dtypes = [], docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, small_source))
        stage_outputs.append(docs_df.collect())
    identified, deduplicated, redacted, mixed, chunks = stage_outputs

    assert all(row.text.strip() for row in identified)
    assert {row[0] for row in source_rows if row[4] > 100} <= {
        row.doc_id for row in identified
    }
    assert set(deduplicated) < set(identified)
    assert 850 < len(deduplicated) == len({row.text for row in deduplicated})

    clean_rows = {row for row in deduplicated if not pattern_spans(row.text)}
    assert clean_rows < set(redacted) and len(redacted) == len(deduplicated)
    for row in set(redacted) - clean_rows:
        assert not pattern_spans(row.text) and row.n_chars == len(row.text)

    assert set(mixed) < set(redacted) and len(set(mixed)) < len(mixed)
    packed_token_counts = Counter()
    expected_token_counts = Counter()
    for row in chunks:
        packed_token_counts[row.doc_id] += row.length
    for row in mixed:
        expected_token_counts[row.doc_id] += len(plain_ids(row.text))
    assert packed_token_counts == expected_token_counts


def test_returns_no_chunks_when_first_stage_drops_all_rows(spark, tmp_path):
    create_literal_df(spark, [[None] * 5], SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
