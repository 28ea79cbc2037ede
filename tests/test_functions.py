"""Tests for column expression helpers."""

import json
import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import lit

from playmart.analytics.payloads import detect_schema_drift
from playmart.functions import clock
from playmart.functions.identity import fingerprint
from playmart.functions.payload import with_fields
from playmart.functions.ratios import ratio, rounded_percent, rounded_ratio
from playmart.operators.rows import create_literal_df
from tests.compare import assert_same_rows
from tests.made_up import at

VALID_TIMESTAMPS = {
    "2024-02-05": "2024-02-05 00:00:00",
    "  2024-02-05 10:11:12 ": "2024-02-05 10:11:12",
    "2024-02-29T10:11:12.5": "2024-02-29 10:11:12.500",
    "2024-02-05 10:11:12.123456Z": "2024-02-05 10:11:12.123456",
    "2024-02-05T23:11:12+02:00": "2024-02-05 23:11:12",
    "2024-03-10 02:30:00": "2024-03-10 02:30:00",
    "0001-01-01 00:00:00": "0001-01-01 00:00:00",
    "9999-12-31 23:59:59.999999": "9999-12-31 23:59:59.999999",
}
INVALID_TIMESTAMPS = [
    *(
        None,
        "",
        "n/a",
        "now",
        "epoch",
        "2024",
        "2024-02",
        "1707127872",
        "17.03.2024 20:05",
    ),
    *(
        "2024-2-5",
        "2023-02-29",
        "0000-01-01",
        "2024-02-05Z",
        "2024-02-05T",
        "2024-02-05 10:11",
    ),
    *(
        "2024-02-05 24:00:00",
        "2024-02-05 10:11:60",
        "2024-02-05 10:11:12.",
        "2024-02-05\n",
    ),
    *(
        "2024-02-05 10:11:12.1234567",
        "2024-02-05 10:11:12 UTC",
        "\t2024-02-05",
        "٢٠٢٤-02-05",
    ),
]
FIELDS = [
    "chapter_id",
    "item_type",
    "materials_used",
    "crafting_time_seconds",
    "success",
]
JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
}


def test_parse_timestamp_returns_wall_clock_time_or_null(spark):
    expected = {text: at(timestamp) for text, timestamp in VALID_TIMESTAMPS.items()}
    expected |= dict.fromkeys(INVALID_TIMESTAMPS)
    df = create_literal_df(spark, zip(expected), "text string")
    assert (
        dict(df.selectExpr("text", clock.parse_timestamp_sql("text")).collect())
        == expected
    )


@pytest.mark.parametrize(
    ("start", "end", "minutes"),
    [
        ("2024-02-05 10:00:59", "2024-02-05 10:01:01", 1),
        ("2024-02-05 10:00:01", "2024-02-05 10:00:59", 0),
        ("2024-02-05 10:01:00", "2024-02-05 10:00:59.999999", -1),
        ("1969-12-31 23:59:59.5", "1970-01-01 00:00:00", 1),
        ("2024-03-10 01:30:00", "2024-03-10 03:30:00", 120),
    ],
)
def test_time_bucket_difference_counts_boundaries_crossed(spark, start, end, minutes):
    start_bucket, end_bucket = (
        clock.time_bucket(clock.timestamp_ntz_literal(at(text)), clock.MINUTE)
        for text in (start, end)
    )
    assert spark.range(1).select(end_bucket - start_bucket).first()[0] == minutes


def test_truncation_handles_timestamp_in_dst_gap(spark):
    timestamp = clock.timestamp_ntz_literal(at("2024-03-10 02:30:00"))
    row = (
        spark.range(1)
        .select(clock.truncate(timestamp, clock.HOUR), clock.week_of(timestamp))
        .first()
    )
    assert tuple(row) == (datetime(2024, 3, 10, 2), datetime(2024, 3, 4).date())


def test_rounded_ratio_rounds_half_away_from_zero(spark):
    pairs = [
        (numerator, count)
        for numerator in range(-60, 260)
        for count in (1, 3, 8, 40, 200, 1000)
    ]
    df = create_literal_df(spark, pairs, "top bigint, count bigint")
    expected = [
        (
            numerator,
            count,
            float(
                (Decimal(numerator) / count).quantize(Decimal("0.01"), ROUND_HALF_UP)
            ),
        )
        for numerator, count in pairs
    ]
    assert df.select("*", rounded_ratio("top", "count")).collect() == expected


def test_division_by_zero_returns_null(spark):
    quotients = (
        divide(lit(1), lit(0)) for divide in (ratio, rounded_ratio, rounded_percent)
    )
    assert tuple(spark.range(1).select(*quotients).first()) == (None, None, None)


def test_fingerprint_distinguishes_nulls_empty_strings_and_column_boundaries(spark):
    pairs = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("a", ""),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
    ]
    fingerprints_df = create_literal_df(spark, pairs * 2, "x string, y string").select(
        fingerprint(["x", "y"])
    )
    assert len(set(fingerprints_df.collect())) == len(pairs)


@pytest.fixture(scope="module")
def payloads():
    """Return synthetic JSON payloads, most fuzzed with one or two random mutations."""
    seed_payloads = [
        '{"chapter_id": 12, "item_type": "a b", "success": true, "crafting_time_seconds": 2.50}',
        '{"materials_used": ["x", "\\u00e9"], "other": {"chapter_id": [1]}, "item_type": "7"}',
        '{"chapter_id":"4","item_type":[true],"success":null,"crafting_time_seconds":1e2}',
    ]
    corpus = {
        *seed_payloads,
        *(
            "",
            "null",
            "[]",
            "[{}]",
            "{}",
            " {} ",
            "{}{}",
            "{},{}",
            "{}]}",
            '{}, {"_seal": 1}]}',
        ),
        *(
            f'{{"chapter_id": {value}}}'
            for value in (2**63 - 1, 2**63, -0.0, "1.0", "01", "NaN")
        ),
        *(
            f'{{"materials_used": {value}}}'
            for value in ("[]", "[null]", '["a", 1]', '[["a"]]')
        ),
        '{"crafting_time_seconds": "NaN", "success": "true", "Chapter_ID": 1}',
        '{"chapter_id": 1, "chapter_id": 1, "success": false}',
        '{"chapter_id":1,"position":{"x":1,"x":2},"location":"a"}',
        '{"_seal":"x","chapter_id":3}',
        '{"_seal":{"a":[]},"flaw":1,"pair":2,"chapter_id":3}',
    }
    rng = random.Random(0)
    for _ in range(6000):
        text = rng.choice(seed_payloads)
        for _ in range(rng.choice([1, 1, 2])):
            position = rng.randrange(len(text))
            char = rng.choice(["", *'{}[]",:.-e0 \\\t'])
            text = text[:position] + char + text[position + rng.choice([0, 1]) :]
        corpus.add(text)
    return sorted(corpus)


def parse_strict_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def extract_typed_fields(text):
    chapter, item, materials, seconds, success = map(
        (parse_strict_json_object(text) or {}).get, FIELDS
    )
    return (
        chapter if type(chapter) is int and abs(chapter) < 2**63 else None,
        item if type(item) is str else None,
        (
            materials
            if type(materials) is list and {*map(type, materials)} <= {str}
            else None
        ),
        float(seconds) if type(seconds) in (int, float) else None,
        success if type(success) is bool else None,
    )


def test_payload_fields_match_strict_json_parser(spark, payloads):
    parsed_df = with_fields(
        create_literal_df(spark, zip(payloads), "properties string"), FIELDS
    )
    assert_same_rows(
        parsed_df, [(text, *extract_typed_fields(text)) for text in payloads]
    )


def test_payload_keys_and_types_match_strict_json_parser(spark, payloads):
    events_df = create_literal_df(spark, zip(payloads), "properties string")
    drift_df = detect_schema_drift(
        events_df.selectExpr("*", "properties AS event_name", "'1' AS game_version")
    )
    expected = []
    for text in payloads:
        if (parsed := parse_strict_json_object(text)) is None:
            expected.append((text, None, "invalid"))
        for key, value in (parsed or {}).items():
            json_type = (
                "null" if value is None else JSON_TYPES.get(type(value), "object")
            )
            expected.append((text, key, json_type))
    assert_same_rows(drift_df.select("event_name", "field_name", "json_type"), expected)
