"""Tests for the number of times each job shuffles event payloads."""

from pathlib import Path
from random import Random

import pytest

from playmart.registry import discover_queries
from tests.made_up import make_delivery_row, event, player, session, write_source

QUERIES = discover_queries()
NUM_EVENTS = 300
PADDING_BYTES = 10_000


@pytest.fixture
def trips(spark, setting, tmp_path, monkeypatch):
    """Return a function that runs a query on padded events and reports shuffle size / payload size."""
    monkeypatch.setattr(
        "playmart.storage.partitions.SMALL_TABLE_BYTES",
        NUM_EVENTS * PADDING_BYTES // 10,
    )
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "false")

    def list_shuffle_files():
        return set(Path(spark.conf.get("spark.local.dir")).rglob("shuffle_*.data"))

    def get_size(file):
        try:
            return file.stat().st_size
        except FileNotFoundError:
            return 0

    def measure_shuffle_ratio(query_name, padded_field="note"):
        # The synthetic padding uses random hex digits so that a shuffle cannot compress it.
        paddings = (
            {padded_field: Random(n).randbytes(PADDING_BYTES // 2).hex()}
            for n in range(NUM_EVENTS)
        )
        events = [
            event(f"e{n}", "p", "2024-02-05 10:30:00", **pad)
            for n, pad in enumerate(paddings)
        ]
        source = write_source(
            tmp_path,
            raw_players=[player("p")],
            raw_sessions=[
                session("s", "p", "2024-02-05 10:00:00", "2024-02-05 11:00:00")
            ],
            raw_game_events=[*events, events[0]],
            event_deliveries=[
                make_delivery_row(1, 9, event("e1", "p", "2024-02-05 10:40:00"))
            ],
        )
        existing = list_shuffle_files()
        QUERIES[query_name](spark, source)
        return sum(map(get_size, list_shuffle_files() - existing)) / (
            NUM_EVENTS * PADDING_BYTES
        )

    return measure_shuffle_ratio


def test_event_fact_shuffles_payloads_once(trips):
    assert trips("fct_game_events") < 1.3


def test_incremental_session_fact_does_not_shuffle_unchanged_events(trips):
    assert trips("fct_sessions_incremental", padded_field="version") < 1.3


def test_incremental_event_fact_does_not_reshuffle_all_payloads(trips):
    assert trips("fct_game_events_incremental") < 1.3


def test_quarantine_shuffles_only_suspect_payloads(trips):
    assert trips("source_quarantine") < 0.3


def test_stream_staging_shuffles_payloads_once(trips):
    assert trips("stream_stage_events") < 1.3


def test_resumed_run_shuffles_payloads_once_per_attempt(trips):
    assert trips("warehouse_resume") < 2.6
