"""Tests for the number of bytes shuffled and written by refresh steps and quality checks.

All IDs and payloads are synthetic.
"""

from pathlib import Path

import pytest

from playmart.models import core
from playmart.models.staging import STAGING_MODELS
from playmart.operators.sieve import Sieve
from playmart.period import AS_OF
from playmart.plans.project import MODELS, MartInputs
from playmart.quality.checks import Relationship, Unique
from playmart.quality.suites import SESSION_OVERLAP
from playmart.sources.parquet import read_table
from playmart.storage.writing import limit_scan_partition_size
from tests.compare import assert_same_rows

NUM_ROWS = 20_000
NOON = "TIMESTAMP_NTZ '2024-02-05 12:00:00'"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def shuffled(spark, setting):
    """Return a function that reports the bytes shuffled since setup, divided by NUM_ROWS."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "false")
    local_dir = Path(spark.conf.get("spark.local.dir"))
    existing = set(local_dir.rglob("shuffle_*.data"))

    def get_size(file):
        try:
            return file.stat().st_size
        except FileNotFoundError:
            return 0

    return (
        lambda: sum(map(get_size, set(local_dir.rglob("shuffle_*.data")) - existing))
        / NUM_ROWS
    )


@pytest.fixture
def sifting(monkeypatch):
    """Force Sieve prefiltering by treating every table as large."""
    monkeypatch.setattr("playmart.operators.sieve.FEW_ROWS", 0)


def table(spark, num_rows=NUM_ROWS, **columns):
    return spark.range(0, num_rows, 1, 2).selectExpr(
        *(f"{v} AS {k}" for k, v in columns.items())
    )


def make_staged_players(spark):
    return table(
        spark, 1, player_id="'0'", **dict.fromkeys(core.PLAYER_ATTRIBUTES, "'x'")
    )


def staged_sessions(spark, num_rows=NUM_ROWS):
    """Build one session per player, with a 128-digit hex ID that a shuffle cannot compress."""
    return table(
        spark,
        num_rows,
        session_id="sha2(string(id), 512)",
        player_id="string(id)",
        session_start_at=NOON,
        session_end_at=NOON,
        platform="'pc'",
        session_duration_minutes="0L",
    )


def make_staged_events(spark, num_rows=NUM_ROWS, **columns):
    defaults = {
        "event_id": "string(id)",
        "player_id": "'0'",
        "game_version": "'1.0.0'",
        "properties": "'{}'",
        "event_at": NOON,
        "event_name": "'game_started'",
        "platform": "'pc'",
    }
    return table(spark, num_rows, **defaults | columns)


def test_similar_payloads_are_colocated_for_shuffle_compression(spark, shuffled):
    events = make_staged_events(spark, properties="sha2(string(id % 500), 512)")
    fact = core.event_fact(
        make_staged_players(spark), staged_sessions(spark, 1), events
    )
    assert len(fact.collect()) == NUM_ROWS
    assert shuffled() < 64


@pytest.mark.parametrize(
    ("given", "held"), [("1GB", 16 << 20), ("2m", 2 << 20), ("999", 999)]
)
def test_limit_scan_partition_size_caps_and_restores_config(
    spark, setting, given, held
):
    setting(MAX_PARTITION_BYTES_KEY, given)
    with limit_scan_partition_size(spark):
        with limit_scan_partition_size(spark):
            pass
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == str(held)
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == given


def test_unique_check_shuffles_only_candidate_duplicates(spark, sifting, shuffled):
    duplicates_and_nulls = table(spark, 5, event_id="if(id < 3, 'thrice', NULL)")
    events = table(spark, event_id="sha2(string(id), 512)").union(duplicates_and_nulls)
    assert_same_rows(Unique("event_id").failures(events, None), [("thrice", 3)])
    assert shuffled() < 20


def test_overlap_check_skips_single_session_players(spark, sifting, shuffled):
    sessions = table(
        spark,
        session_id="sha2(string(id), 512)",
        player_id="sha2(string(greatest(id, 1)), 384)",
        session_start="'2024-02-05 10:00:00'",
        session_end="'2024-02-05 11:30:00'",
    )
    assert len(SESSION_OVERLAP.failures(sessions, None).collect()) == 1
    assert shuffled() < 4 * (128 + 96)


def test_prefilter_preserves_all_overlaps(spark, tangled_source, request):
    sessions = read_table(spark, tangled_source, "raw_sessions")
    expected = SESSION_OVERLAP.failures(sessions, None).collect()
    request.getfixturevalue("sifting")
    assert expected
    assert_same_rows(SESSION_OVERLAP.failures(sessions, None), expected)


def test_duplicate_detection_shuffles_short_hashes(spark, shuffled):
    Sieve.of_repeats(make_staged_events(spark), ["event_id"])
    assert shuffled() < 10


def test_duplicate_events_do_not_reshuffle_all_sessions(spark, sifting, shuffled):
    events = make_staged_events(
        spark, 2, event_id="'twice'", player_id="string(id div 2)"
    )
    fact = core.event_fact(make_staged_players(spark), staged_sessions(spark), events)
    # Only duplicate events have been joined so far; the rest are joined lazily on read.
    assert shuffled() < 0.5 * 128
    assert [row.seconds_since_session_start for row in fact.collect()] == [0]


def test_prefilter_preserves_sessions_of_duplicate_events(
    spark, crowded_source, request
):
    staged = [model.read(spark, crowded_source) for model in STAGING_MODELS]
    expected = core.event_fact(*staged)
    request.getfixturevalue("sifting")
    assert_same_rows(core.event_fact(*staged), expected)


def make_single_event_session_inputs(spark):
    staged = {
        "stg_players": make_staged_players(spark),
        "stg_sessions": staged_sessions(spark),
        "stg_game_events": make_staged_events(spark, player_id="string(id)"),
    }
    return MartInputs(staged.__getitem__, AS_OF, store_tallies=True)


def test_funnel_does_not_regroup_materialized_aggregates(spark, request):
    inputs = make_single_event_session_inputs(spark)
    assert inputs.tallies.count() == NUM_ROWS
    shuffled = request.getfixturevalue("shuffled")
    funnel = MODELS["funnel_sessions"].compute(inputs)
    assert sum(row.sessions_with_game_started for row in funnel.collect()) == NUM_ROWS
    assert shuffled() < 3 * 128


@pytest.mark.parametrize("mart", ["fct_sessions", "funnel_sessions"])
def test_materializing_aggregates_does_not_change_mart(spark, tangled_source, mart):
    read = {
        model.name: model.read(spark, tangled_source) for model in STAGING_MODELS
    }.__getitem__
    materialized = MartInputs(read, AS_OF, store_tallies=True)
    lazy = MartInputs(read, AS_OF)
    assert_same_rows(MODELS[mart].compute(materialized), MODELS[mart].compute(lazy))


def test_shared_aggregates_are_compressed_like_marts(spark):
    files = make_single_event_session_inputs(spark).tallies.inputFiles()
    total_bytes = sum(Path(file.removeprefix("file:")).stat().st_size for file in files)
    assert 0 < total_bytes / NUM_ROWS < 0.7 * 128


def test_counting_orphans_shuffles_each_side_once(spark, shuffled):
    sessions = staged_sessions(spark).select("session_id")
    events = sessions.union(table(spark, 5, session_id="if(id < 3, 'unknown', NULL)"))
    orphan_count_df = Relationship("session_id", "fct_sessions").count(
        events, lambda _: sessions
    )
    assert orphan_count_df.collect() == [(3,)]
    assert shuffled() < 2.5 * 128
