"""Tests for Sieve, the probabilistic prefilter that reduces the number of rows shuffled."""

import pytest

from playmart.operators import sieve
from playmart.operators.sieve import Sieve


@pytest.mark.parametrize(("words", "most_passed"), [(1000, 1200), (1, 10_000)])
def test_no_false_negatives_even_when_saturated(spark, monkeypatch, words, most_passed):
    monkeypatch.setattr(sieve, "_MOST_WORDS", words)
    df = spark.range(10_000).selectExpr("id", "string(nullif(id, 0)) AS key")
    duplicate_filter = Sieve.of_repeats(df.union(df.filter("id < 1000")), ["key"])
    candidate_ids = {
        row.id for row in df.filter(duplicate_filter.passes("key")).collect()
    }
    assert candidate_ids >= set(range(1000)) and len(candidate_ids) <= most_passed
