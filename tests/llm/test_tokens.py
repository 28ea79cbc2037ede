"""Test that token IDs match the tokenizer and round-trip through compression and token files."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm import tokens
from playmart.llm.files import open_file
from playmart.llm.grammar import re_pair
from playmart.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, plain_ids, read_table_rows

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000aZé字😀7.,!'-_\0",
    "'s",
    "the",
]
TEXTS = st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"]), max_size=25).map(
    "".join
)


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.none() | TEXTS, min_size=1, max_size=5))
def test_per_word_encoding_matches_full_text_encoding(texts):
    encoder = tokens.get_encoder(tokens.resolve_tokenizer_path(None))
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(plain_ids, texts)
    )


def test_cache_eviction_does_not_change_encoding(monkeypatch, small_source):
    monkeypatch.setattr(tokens, "_REMEMBERED_IDS", 5000)
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 2048)
    encoder = tokens.Encoder(tokens.resolve_tokenizer_path(None))
    for (text,) in read_table_rows(small_source, "documents", "text")[:60]:
        assert encoder.encode(pa.array([text]))[0].tolist() == plain_ids(text)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        tokens.Encoder(tokens.get_vocab_path("word_bpe_49k.json"))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(1, 12)), min_size=1), st.data()
)
def test_grammar_expands_any_range_losslessly(runs, data):
    ids = np.repeat(*zip(*runs)).astype(np.uint32) * 20_000
    grammar, symbols = re_pair(ids)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert grammar.lengths[symbols].sum() == len(ids)
    assert grammar.expand(symbols, start, stop).tolist() == ids[start:stop].tolist()


@pytest.mark.parametrize("phrase", [[5], [1, 2], list(range(40))])
def test_re_pair_compresses_repeated_phrases(phrase):
    ids = np.array(phrase * 1000, np.uint32)
    grammar, symbols = re_pair(ids)
    assert len(symbols) + 2 * len(grammar.rules) < len(ids) / 10


def test_token_files_round_trip_in_doc_id_order(spark, tmp_path, small_source):
    rows = make_edge_case_rows() + [
        (i + 10, t)
        for i, t in read_table_rows(small_source, "documents", "doc_id", "text")
    ]
    output_dir = str(tmp_path / "token files")
    write_token_files(
        documents(spark, rows), output_dir, shard_ids=50_000, file_ids=100_000
    )
    stored_rows = read_token_files(spark, output_dir).orderBy("start").collect()

    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    assert_same_rows(actual, [(doc_id, plain_ids(text)) for doc_id, text in rows])
    assert [row.doc_id for row in stored_rows] == sorted(
        i for i, _ in rows if i is not None
    ) + [None] * 2
    assert [row.start for row in stored_rows] == np.cumsum(
        [0] + [len(ids) for _, ids in actual]
    )[:-1].tolist()
    assert [row.n_tokens for row in stored_rows] == [len(ids) for _, ids in actual]

    all_token_ids = np.concatenate([ids for _, ids in actual])
    total_bytes = sum(path.stat().st_size for path in Path(output_dir).glob("*.repair"))
    assert total_bytes < 1.7 * len(all_token_ids)
    for entry in spark.read.parquet(f"{output_dir}/manifest").collect():
        with open_file(f"{output_dir}/{entry.file}") as stream:
            token_file = TokenFile(stream)
            for start, stop in np.sort(
                np.random.default_rng(0).integers(entry.n_ids, size=(20, 2))
            ):
                assert (
                    token_file.read(start, stop)
                    == all_token_ids[entry.start :][start:stop]
                ).all()
            with pytest.raises(IndexError):
                token_file.read(0, entry.n_ids + 1)


def test_empty_input_round_trips_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    write_token_files(documents(spark, []), str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), str(tmp_path))


def test_rejects_invalid_token_file():
    with pytest.raises(ValueError, match="no token file"):
        TokenFile(pa.BufferReader(b"x" * 100))
