"""Tests for streaming jobs with different batch boundaries, late data and crash recovery."""

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from playmart.concurrency import map_concurrently
from playmart.registry import STREAM_JOBS
from playmart.specs import spec_sql
from playmart.streaming.counts import HourlyEventCounts
from playmart.streaming.ingest import SourceChecks, StagedEvents
from playmart.streaming.job import OutOfOrderLoadError
from playmart.streaming.matching import EventSessionMatches
from playmart.streaming.replay import replay
from playmart.streaming.streaks import DeathStreaks
from playmart.streaming.visits import Visits
from tests.compare import assert_matches_sql, assert_same_rows
from tests.made_up import (
    at,
    make_delivery_row,
    event,
    player,
    session,
    unreadable,
    write_parquet_file,
    write_source,
)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that writes one inbox file per input table and runs a new job instance."""
    source = write_source(tmp_path / "source", raw_players=[player("p")])
    file_ids = count()

    def run_batch(job_class, *tables):
        for name, rows in zip(job_class.follows, tables, strict=True):
            write_parquet_file(
                tmp_path / f"inbox/{name}.parquet/{next(file_ids)}.parquet", name, rows
            )
        job = job_class(spark, source, str(tmp_path / "target"))
        job.catch_up(str(tmp_path / "inbox"))
        return job

    return run_batch


def happening(time, name="player_died"):
    return event(time, "p", f"2024-04-08 {time}:00", name)


def test_results_are_independent_of_batching_and_restarts(
    spark, tangled_source, tmp_path
):
    def check_job(name):
        job = replay(
            STREAM_JOBS[name], spark, tangled_source, str(tmp_path / name), waves=6
        )
        assert_matches_sql(job.result(), tangled_source, spec_sql(f"stream_{name}"))

    map_concurrently(spark, check_job, STREAM_JOBS, threads=len(STREAM_JOBS))


def test_batch_retry_after_crash_is_idempotent(feed):
    class FailAfterCommitJob(HourlyEventCounts):
        def _after_commit(self, batch):
            raise OSError("made-up outage")

    late_row = make_delivery_row(2, 9, event("old", "p", "2024-04-07 00:29:59"))
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        feed(
            FailAfterCommitJob, [make_delivery_row(1, 9, happening("10:00")), late_row]
        )
    next_batch = [
        make_delivery_row(3, 10, happening("10:00")),
        make_delivery_row(4, 10, happening("10:01")),
    ]
    job = feed(HourlyEventCounts, next_batch)
    assert job.result().collect() == [(at("2024-04-08 10:00"), "player_died", 2, 1)]
    assert job.store.read("set_aside").collect() == [(*late_row, "late")]


def test_far_out_of_order_load_raises_instead_of_silently_dropping_rows(feed):
    feed(
        HourlyEventCounts,
        [make_delivery_row(2, 15, event("new", "p", "2024-04-14 10:00:00"))],
    )
    with pytest.raises(OutOfOrderLoadError):
        feed(HourlyEventCounts, [make_delivery_row(1, 9, happening("10:00"))])


def test_dropped_row_fails_continuous_run_and_subsequent_restart(feed, tmp_path):
    job = feed(
        HourlyEventCounts,
        [make_delivery_row(2, 15, event("new", "p", "2024-04-14 10:00:00"))],
    )
    late_file = tmp_path / "inbox/event_deliveries.parquet/late.parquet"
    write_parquet_file(
        late_file, "event_deliveries", [make_delivery_row(1, 9, happening("10:00"))]
    )
    with pytest.raises(OutOfOrderLoadError):
        job.run(str(tmp_path / "inbox"), processingTime="1 second")
    with pytest.raises(OutOfOrderLoadError):
        feed(HourlyEventCounts, [])


@pytest.mark.parametrize(
    ("kind", "memory"), [(DeathStreaks, "marks"), (Visits, "seen")]
)
def test_batch_does_not_read_or_write_unaffected_partitions(feed, kind, memory):
    event_names = ["player_died"] * 3 + ["checkpoint_reached"]
    history = [
        event(f"{day}-{n}", "p", f"2024-03-{day} 10:0{n}:00", name)
        for day in range(10, 20)
        for n, name in enumerate(event_names)
    ]
    store = feed(kind, history).store
    unaffected_days = [f"2024-03-{day}" for day in range(11, 18)]
    late_times = ["1970-01-01", "2024-03-19 09:00:00"]
    with unreadable(
        store.paths(memory, unaffected_days) + store.paths(kind.table, unaffected_days)
    ):
        job = feed(kind, [event("x", "p", time, "player_died") for time in late_times])
    assert job.store.paths(kind.table, unaffected_days) == store.paths(
        kind.table, unaffected_days
    )
    assert sum(row.deaths for row in job.result().collect()) == 32


def test_deduplicates_across_batches_and_quarantines_invalid_rows(feed):
    invalid_event = event("e", "p", "n/a", "PLAYER_DIED")
    feed(StagedEvents, [happening("10:00"), invalid_event])
    job = feed(
        StagedEvents,
        [happening("10:00", "Player_Died"), happening("10:00", "game_closed")],
    )
    assert_same_rows(
        job.result().select("event_name"), [("player_died",), ("game_closed",)]
    )
    assert job.store.read("quarantine").collect() == [(*invalid_event, "no_time")]


def test_late_event_merges_two_visits(feed):
    assert feed(Visits, [happening("10:00"), happening("11:00")]).result().count() == 2
    visits_df = feed(
        Visits, [happening("10:30", "enemy_killed"), happening("10:00")]
    ).result()
    assert visits_df.collect() == [
        ("p", at("2024-04-08 10:00"), at("2024-04-08 11:00"), 3, 2, 1, 0)
    ]


def test_late_progress_events_shorten_then_remove_streak(feed):
    def ingest_and_get_streaks(*events):
        return (
            feed(DeathStreaks, events)
            .result()
            .select("deaths", "resolved_at")
            .collect()
        )

    assert ingest_and_get_streaks(
        *map(happening, ["10:00", "10:01", "10:02", "10:03"])
    ) == [(4, None)]
    assert ingest_and_get_streaks(happening("10:02", "checkpoint_reached")) == [
        (3, at("2024-04-08 10:02"))
    ]
    assert ingest_and_get_streaks(happening("10:00", "chapter_completed")) == []


def test_source_checks_aggregate_load_across_batches(feed, caplog):
    orphan_row = make_delivery_row(0, 9, event("e", "stranger", "2024-04-08"))
    assert feed(SourceChecks, [orphan_row]).result().filter("alert").count() == 1
    assert "relationships" in caplog.text

    job = feed(
        SourceChecks,
        [make_delivery_row(n, 9, happening("10:00")) for n in range(1, 100)],
    )
    assert job.result().select("checked_rows", "alert").collect() == [(100, False)] * 7
    assert job.store.read("failing_rows").collect() == [
        (*orphan_row, "relationships", "player_id")
    ]


def test_event_matches_sessions_delivered_up_to_three_days_later(feed):
    def make_session_delivery(delivery_id, day):
        return make_delivery_row(
            delivery_id, day, session("s", "p", "2024-04-08", "2024-04-09")
        )

    def run_matching(events, sessions):
        result_df = feed(EventSessionMatches, events, sessions).result()
        return sorted(row[:2] for row in result_df.collect())

    assert run_matching([make_delivery_row(1, 9, happening("10:00"))], []) == [
        (1, None)
    ]
    assert run_matching(
        [make_delivery_row(2, 12, happening("11:00"))], [make_session_delivery(7, 12)]
    ) == [(1, 7), (2, 7)]
    assert run_matching(
        [], [make_session_delivery(8, 12), make_session_delivery(9, 13)]
    ) == [(1, 7), (1, 8), (2, 7), (2, 8), (2, 9)]
