"""Tests for SpanJoin against a nested-loop range join, with zero, one or all keys treated as skewed."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id, zeroifnull

from playmart.operators.grid import Grid
from playmart.operators.rows import create_literal_df
from playmart.operators.span_join import SpanJoin
from tests.compare import assert_same_rows

SPAN_SCHEMA = "owner string, name string, began timestamp_ntz, ended timestamp_ntz"
POINT_SCHEMA = (
    "owner string, at timestamp_ntz, label string, amount bigint, level bigint"
)


def generate_spans_and_points():
    choice = random.Random(7).choice
    keys = ["hot"] * 6 + ["a", "b", "", None]
    offsets = [
        timedelta(microseconds=n)
        for n in (0, 0, 1, 15, 16, 10**6, 899 * 10**6, 9 * 10**8)
    ]
    durations = [
        *offsets,
        *(timedelta(hours=n) for n in (-1, 1, 23, 24, 49, 24 * 365 * 75)),
    ]

    def random_ts():
        day = choice([0, 0, 0, 1, 2, 9, -19_760])
        return (
            datetime(2024, 2, 5)
            + timedelta(day, hours=choice([0, 1, 23]))
            + choice(offsets)
        )

    spans = []
    for _ in range(150):
        start = random_ts()
        end = choice([start + choice(durations)] * 9 + [None])
        spans += [(choice(keys), choice(["x", "y", None]), start, end)] * choice(
            [1, 1, 2]
        )
    points = []
    for _ in range(500):
        ts = choice(
            [random_ts()] * 7
            + [random_ts() + timedelta(4), random_ts() + timedelta(5000), None]
        )
        values = choice([-3, 0, 5, None]), choice([*range(200), *[None] * 50])
        points.append(
            (choice([*keys, "stranger"]), ts, choice(["k", "d", None]), *values)
        )
    return spans, points


SPANS, POINTS = generate_spans_and_points()


def holds(span, point):
    (span_key, _, start, end), (point_key, ts, *_) = span, point
    return (
        None not in (span_key, end, ts) and span_key == point_key and start <= ts <= end
    )


def holders(point):
    return [span for span in SPANS if holds(span, point)]


@pytest.fixture(params=[1000, 12, 0], ids=["calm", "one key crowded", "all crowded"])
def join(request):
    return SpanJoin("owner", "at", "began", "ended", crowd_limit=request.param)


@pytest.fixture
def sides(spark):
    return create_literal_df(spark, POINTS, POINT_SCHEMA), create_literal_df(
        spark, SPANS, SPAN_SCHEMA
    )


def test_all_pairs_returns_every_match(join, sides):
    expected = [(*point, *span[1:]) for point in POINTS for span in holders(point)]
    assert_same_rows(join.all_pairs(*sides), expected)


def test_first_span_returns_earliest_match(join, sides):
    def sort_key(span):
        _, name, start, end = span
        return start, name is None, name or "", end

    null_span = (None,) * 4
    expected = [
        (*p, *min(holders(p), key=sort_key, default=null_span)[1:]) for p in POINTS
    ]
    assert_same_rows(join.first_span(*sides, tie_break=["name"]), expected)

    owner_values = {"hot": 1, "stranger": 2}
    owners = create_literal_df(
        sides[0].sparkSession, [*owner_values.items(), (None, 3)], "owner string, n int"
    )
    enriched = join.first_span_and_owner(*sides, owners, tie_break=["name"])
    assert_same_rows(enriched, [(*row, owner_values.get(row[0])) for row in expected])


def test_oversized_day_is_split_across_partitions(join, sides, monkeypatch):
    monkeypatch.setattr("playmart.operators.day_ranges.MOST_ROWS", 20)
    points, spans = sides
    spark = points.sparkSession
    matched = next(point for point in POINTS if holders(point))
    points = create_literal_df(
        spark, [(*matched[:3], n, *matched[4:]) for n in range(100)], POINT_SCHEMA
    )
    owners = create_literal_df(spark, [(matched[0], 1)], "owner string, n int")
    enriched = join.first_span_and_owner(points, spans, owners, ["name"])
    assert_same_rows(
        enriched, join.first_span(points, spans, ["name"]).withColumn("n", lit(1))
    )
    assert enriched.select(spark_partition_id()).distinct().count() > 1


def test_with_holders_counts_distinct_matching_spans(join, sides):
    expected = [(*point, len(set(holders(point)))) for point in POINTS]
    assert_same_rows(join.with_holders(*sides), expected)


def test_tally_aggregates_by_label(join, sides):
    expected = []
    for span in set(SPANS):
        for label in ("k", "d", None):
            matches = [
                p for p in POINTS if holds(span, p) and p[2] == label
            ] * SPANS.count(span)
            if times := [point[1] for point in matches]:
                amount = sum(point[3] or 0 for point in matches)
                expected.append(
                    (*span, label, len(times), min(times), max(times), amount)
                )
    aggregates = join.tally(*sides, labels=["label"], sums=["amount"])
    agg_exprs = (
        F.sum("points"),
        F.min("first_at"),
        F.max("last_at"),
        zeroifnull(F.sum("amount")),
    )
    assert_same_rows(
        aggregates.groupBy(*sides[1].columns, "label").agg(*agg_exprs), expected
    )


def test_tally_computes_max_per_span(join, sides):
    expected = []
    for span in set(SPANS):
        if levels := {point[4] for point in POINTS if holds(span, point)}:
            expected.append((*span, max(levels - {None}, default=None)))
    aggregates = join.tally(*sides, maxima=["level"])
    assert_same_rows(
        aggregates.groupBy(*sides[1].columns).agg(F.max("level")), expected
    )


def test_very_long_span_is_split_into_days_only_near_other_spans(spark):
    short_spans = [
        ("a", "x", datetime(2024, 2, day), datetime(2024, 2, day, 1))
        for day in (5, 6, 7)
    ]
    long_span = ("a", "endless", datetime.min, datetime.max)
    spans = create_literal_df(spark, [*short_spans, long_span], SPAN_SCHEMA)
    grid = Grid.fit(spans, "owner", "began", "ended", crowd_limit=10)
    assert grid.cut(spans, "began", "ended").filter("name = 'endless'").count() < 150


def test_only_keys_above_threshold_are_marked_skewed(sides):
    spans = sides[1].dropna(subset=["owner", "ended"])
    assert Grid.fit(spans, "owner", "began", "ended", crowd_limit=1000).crowded is None
    skewed_keys = Grid.fit(spans, "owner", "began", "ended", crowd_limit=12).crowded
    assert skewed_keys.collect() == [("hot",)]
