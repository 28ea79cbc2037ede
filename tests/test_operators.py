"""Tests for generic DataFrame operators against pure Python reference implementations."""

import random
import statistics
from datetime import datetime, timedelta
from itertools import accumulate, pairwise, permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, spark_partition_id

from playmart.operators.joins import null_safe_semi_join, lookup, null_safe_anti_join
from playmart.operators.overlaps import find_overlapping_pairs
from playmart.operators.quantiles import exact_median, exact_percentiles, with_rank
from playmart.operators.rows import create_literal_df, repeat_rows
from playmart.operators.running import (
    RunningAggregate,
    find_consecutive_within_gap,
    with_running_aggregates,
)
from playmart.operators.span_sets import SpanSet
from tests.compare import assert_same_rows


def timestamp_at_minute(minute):
    return datetime(2024, 2, 5) + timedelta(minutes=minute)


@pytest.fixture
def chance():
    return random.Random(11)


def test_null_keys_match_only_in_null_safe_joins(spark):
    left_df = create_literal_df(spark, [("a",), ("b",), (None,)], "id string")
    right_df = create_literal_df(
        spark, [("a", 1), ("a", 2), (None, 3)], "id string, n int"
    )
    assert_same_rows(
        lookup(left_df, right_df, ["id"]),
        [("a", 1), ("a", 2), ("b", None), (None, None)],
    )
    assert_same_rows(null_safe_semi_join(left_df, right_df, ["id"]), [("a",), (None,)])
    assert_same_rows(null_safe_anti_join(left_df, right_df, ["id"]), [("b",)])


def test_repeat_rows_handles_block_boundaries(spark):
    counts = [("none", 0), ("one", 1), ("block", 10_000), ("more", 20_001)]
    repeated_df = repeat_rows(
        create_literal_df(spark, counts, "name string, times bigint"), "times"
    )
    assert_same_rows(repeated_df.groupBy("name").count(), counts[1:])


@pytest.mark.parametrize("sizes", [[7], [12, 3]])
def test_running_aggregates_carry_across_chunks(spark, chance, sizes):
    groups = {key: [chance.randint(-9, 9) for _ in range(60)] for key in ("a", None)}
    rows = [
        (key, i, value)
        for key, values in groups.items()
        for i, value in enumerate(values)
    ]
    result_df = with_running_aggregates(
        create_literal_df(spark, rows, "key string, position int, value int"),
        ["key"],
        order=["position"],
        chunk=[floor(col("position") / size) for size in sizes],
        so_far=RunningAggregate(F.sum, "value"),
        least_later=RunningAggregate(F.min, "value", backward=True, exclusive=True),
    )
    expected = [
        (key, i, values[i], total, min(values[i + 1 :], default=None))
        for key, values in groups.items()
        for i, total in enumerate(accumulate(values))
    ]
    assert_same_rows(result_df, expected)


def test_finds_consecutive_rows_within_gap_across_chunks(spark, chance):
    minutes = list(
        accumulate(chance.choice([1, 2, 9, 10, 10, 11, 50]) for _ in range(300))
    )
    df = create_literal_df(
        spark,
        [("a", timestamp_at_minute(n)) for n in minutes],
        "key string, at timestamp_ntz",
    )
    pairs_df = find_consecutive_within_gap(
        df, ["key"], "at", [], gap_seconds=600
    ).select("previous_at", "at")
    assert_same_rows(
        pairs_df,
        [
            (timestamp_at_minute(a), timestamp_at_minute(b))
            for a, b in pairwise(minutes)
            if b - a <= 10
        ],
    )


def test_hot_key_within_one_hour_is_spread_across_partitions(spark, setting):
    setting("spark.sql.shuffle.partitions", "8")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    timestamp_expr = (
        "timestamp_ntz '2024-02-05 10:00:00' + INTERVAL '0.1' SECOND * id AS at"
    )
    pairs_df = find_consecutive_within_gap(
        spark.range(36_000).selectExpr("1 AS key", timestamp_expr), ["key"], "at", [], 1
    )
    partition_sizes = [
        row["count"] for row in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 35_999 and max(partition_sizes) < 36_000 / 6


def test_quantiles_and_ranks_are_exact(spark, chance):
    def sample_value():
        return chance.choice(
            [0.0, 1.0, 1.0, chance.uniform(-5, 5), chance.lognormvariate(0, 9)]
        )

    sizes = {"a": 1, "b": 20, None: 333}
    groups = {
        key: sorted(sample_value() for _ in range(size)) for key, size in sizes.items()
    }
    pairs = [(key, value) for key, values in groups.items() for value in values]
    df = create_literal_df(
        spark, [*pairs, ("a", None), ("void", None)], "key string, x double"
    )

    medians = [(key, statistics.median(values)) for key, values in groups.items()]
    assert_same_rows(exact_median(df, ["key"], "x", "median"), medians)
    p95_values = [
        (key, values[(len(values) * 95 - 1) // 100]) for key, values in groups.items()
    ]
    assert_same_rows(exact_percentiles(df, ["key"], "x", {"p95": 95}), p95_values)
    ranks = [(key, x, 1 + sum(other > x for other in groups[key])) for key, x in pairs]
    assert_same_rows(with_rank(df.dropna(subset="x"), ["key"], "x", "rank"), ranks)


def test_overlap_detection_compares_string_bounds_lexicographically(spark, chance):
    bounds = [
        str(timestamp_at_minute(n))
        for n in (0, 10, 59, 60, 61, 1500, 20_000, 60_000, 10**7)
    ]
    bounds += [
        bounds[1].replace(" ", "T"),
        f" {bounds[3]}",
        "2024-02-05",
        "",
        "n/a",
        "é",
        None,
    ]
    column_values = (["p", "p", "q", None], [*"abcdefgh", None], bounds, bounds)
    rows = [tuple(map(chance.choice, column_values)) for _ in range(150)]
    rows += rows[:20]
    expected = [
        (left[0], *left[1:], *right[1:])
        for left, right in permutations([row for row in rows if None not in row], 2)
        if left[0] == right[0]
        and left[1] < right[1]
        and left[2] < right[3]
        and left[3] > right[2]
    ]
    ranges_df = create_literal_df(
        spark, rows, "owner string, id string, low string, high string"
    )
    pairs_df = find_overlapping_pairs(ranges_df, "owner", "id", "low", "high")
    assert_same_rows(pairs_df.select("owner", "first.*", "second.*"), expected)


def test_merges_overlapping_intervals_across_time_buckets(spark, chance):
    starts = sorted(chance.randrange(0, 9000, 10) for _ in range(200))
    intervals = [
        (start, start + chance.choice([0, 5, 10, 20, 60, 200])) for start in starts
    ]
    merged = []
    for start, end in intervals:
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]), merged[-1][2] + 1)
        else:
            merged.append((start, end, 1))
    df = create_literal_df(
        spark,
        [
            ("a", timestamp_at_minute(start), timestamp_at_minute(end), 1)
            for start, end in intervals
        ],
        "key string, began timestamp_ntz, ended timestamp_ntz, n int",
    )
    expected = [
        ("a", timestamp_at_minute(start), timestamp_at_minute(end), n)
        for start, end, n in merged
    ]
    assert_same_rows(SpanSet(["key"], "began", "ended").merge(df, ["n"]), expected)
