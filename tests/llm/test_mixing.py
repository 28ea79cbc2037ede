"""Tests for source mixing: entropy target, epoch limit and per-source token budgets."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from playmart.llm import queries
from playmart.llm.mixing import MixTarget, mix
from playmart.llm.tokens import token_count
from playmart.operators.rows import create_literal_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    plain_ids,
    with_conflicting_columns,
)

SIZES = np.array([1e6, 1e5, 1e3])
SOURCE_COUNTS = np.array([1.0, 2.0, 1.0])
ROWS = [
    (i, "big" if i % 10 < 8 else "middle" if i % 50 != 49 else None, 5 + i % 37)
    for i in range(3000)
]


def make_token_counts_df(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, source string, n_tokens long")
    )


def weights(target):
    raw_weights = np.repeat(SIZES, SOURCE_COUNTS.astype(int)) ** target.exponent(
        SIZES, SOURCE_COUNTS
    )
    return raw_weights / raw_weights.sum()


def test_exponent_meets_entropy_target():
    source_weights = weights(MixTarget(entropy=1.7, max_epochs=1e9))
    assert -(source_weights * np.log2(source_weights)).sum() == pytest.approx(1.7)
    assert weights(MixTarget(entropy=5, max_epochs=1e9)) == pytest.approx([0.25] * 4)
    assert MixTarget(entropy=0.1).exponent(SIZES, SOURCE_COUNTS) == 1


def test_max_epochs_takes_precedence_over_entropy_target():
    assert weights(MixTarget(entropy=1.9, max_epochs=3))[
        -1
    ] * 1_201_000 == pytest.approx(3000)
    with pytest.raises(ValueError, match="epochs"):
        MixTarget(tokens=10**9).exponent(SIZES, SOURCE_COUNTS)


def test_sources_fill_token_budgets_with_contiguous_positions(spark):
    mixed_df = mix(
        make_token_counts_df(spark, ROWS),
        MixTarget(tokens=100_000, max_epochs=6),
        block_rows=100,
    )
    streams = defaultdict(list)
    for row in mixed_df.orderBy("position").collect():
        streams[row.source].append(row)
    assert sum(stream[0].weight for stream in streams.values()) == pytest.approx(1)
    for source, stream in streams.items():
        end_offsets = np.cumsum([row.n_tokens for row in stream]).tolist()
        assert [row.position for row in stream] == [0, *end_offsets[:-1]]
        assert abs(end_offsets[-1] - 100_000 * stream[0].weight) <= 41 / 2
        counts_by_doc = Counter(row.doc_id for row in stream)
        sample_counts = [
            counts_by_doc[doc_id]
            for doc_id, doc_source, _ in ROWS
            if doc_source == source
        ]
        assert max(sample_counts) - min(sample_counts) <= 1 and max(sample_counts) <= 6
        assert all(0 < row.progress < 1 and row.block == "extra" for row in stream)
    first_epoch, second_epoch = (
        [row.doc_id for row in streams[None] if row.epoch == e] for e in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)


def test_mix_depends_on_seed_but_not_partitioning(spark):
    def collect_positions(num_partitions, seed):
        mixed_df = mix(
            make_token_counts_df(spark, ROWS).repartition(num_partitions),
            seed=seed,
            block_rows=200,
        )
        return sorted(mixed_df.select("doc_id", "position").collect())

    assert (
        collect_positions(2, seed=1)
        == collect_positions(5, seed=1)
        != collect_positions(2, seed=2)
    )


def test_single_source_samples_each_edge_case_row_once(spark):
    input_df = documents(
        spark, [(*row, None) for row in make_edge_case_rows()], ", source string"
    )
    mixed_df = mix(input_df.withColumn("n_tokens", token_count(input_df)), block_rows=1)
    expected = [
        (doc_id, len(plain_ids(text)), 0) for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows(mixed_df.select("doc_id", "n_tokens", "epoch"), expected)


@pytest.mark.parametrize("rows", [[], [(1, "a", None), (2, "a", 0)]])
def test_input_without_tokens_returns_empty_mix(spark, rows):
    assert mix(make_token_counts_df(spark, rows)).count() == 0


def test_source_mixture_downsamples_and_upsamples(spark, small_source):
    counts_by_doc = Counter(
        row.doc_id for row in queries.source_mixture(spark, small_source).collect()
    )
    assert 800 < len(counts_by_doc) < 1000 and max(counts_by_doc.values()) == 2
