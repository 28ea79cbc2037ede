"""Tests that jobs limit their scans of the events without dropping edge-case rows.

All rows are synthetic.
"""

import json
from dataclasses import replace

import pytest

from playmart.incremental.marts import EventFact
from playmart.period import AS_OF
from playmart.plans import refresh, validation
from playmart.plans.project import MODELS, select_models
from playmart.plans.warehouse import Warehouse
from playmart.specs import spec_sql
from tests.compare import assert_matches_sql, assert_same_rows
from tests.made_up import (
    make_delivery_row,
    event,
    player,
    session,
    write_parquet_file,
    write_source,
)

NUM_EVENTS = 20_000


@pytest.fixture
def source(tmp_path):
    """Write a source with many valid events on one day and a few edge cases across days."""
    edge_case_events = [
        event("twice", "p", "2024-02-05 10:20:00"),
        event("twice", "p", "2024-02-06 10:20:00"),
        event("beside the loser", "unknown", "2024-02-06 10:20:00", name="unheard_of"),
        event("beside the newcomers", None, "2024-02-07 10:20:00", name=None),
        event(None, "p", "2024-02-05 10:20:00"),
        event(None, None, None),
        event("", "p", "no time"),
    ]
    late_events = [
        event("e1", "p", "2024-02-07 10:40:00"),
        event(None, "p", "2024-02-07 10:40:00"),
        *(event(f"new{n}", "p", "2024-02-07 10:40:00") for n in range(100)),
    ]
    return write_source(
        tmp_path / "source",
        raw_players=[player("p")],
        raw_sessions=[
            session("s", "p", "2024-02-05 10:00:00", "2024-02-05 11:00:00"),
            session("t", "p", "2024-02-05 10:50:00", "2024-02-05 11:10:00"),
        ],
        raw_game_events=[
            event(f"e{n}", "p", "2024-02-05 10:30:00") for n in range(NUM_EVENTS)
        ]
        + edge_case_events,
        session_deliveries=[
            make_delivery_row(
                1,
                9,
                session("early", "p", "2024-02-05 09:00:00", "2024-02-05 10:25:00"),
            )
        ],
        event_deliveries=[
            make_delivery_row(n, 9, row) for n, row in enumerate(late_events)
        ],
    )


@pytest.fixture
def passes(spark, tmp_path_factory):
    """Return a function that runs an action and reports records read / NUM_EVENTS from its event log."""

    def count_scans(action):
        context = spark.sparkContext._jsc.sc()
        jvm = spark._jvm
        log_dir = tmp_path_factory.mktemp("log")
        conf = context.getConf().set("spark.eventLog.compress", "false")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
            conf.set("spark.eventLog.rolling.enabled", "false"),
        )
        context.listenerBus().waitUntilEmpty()
        listener.start()
        context.addSparkListener(listener)
        try:
            action()
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        with (log_dir / "log").open() as lines:
            tasks = [
                entry for entry in map(json.loads, lines) if "Task Metrics" in entry
            ]
        return (
            sum(task["Task Metrics"]["Input Metrics"]["Records Read"] for task in tasks)
            / NUM_EVENTS
        )

    return count_scans


def test_incremental_event_fact_reuses_scans(
    spark, source, tmp_path, monkeypatch, passes
):
    monkeypatch.setattr("playmart.storage.partitions.SMALL_TABLE_BYTES", 0)
    job = EventFact(spark, source, str(tmp_path / "target"))
    initial_scans = passes(lambda: job.catch_up(through=AS_OF))
    incremental_scans = passes(job.catch_up)
    assert 1 < initial_scans < 6.5
    assert 1 < incremental_scans < 4.5
    assert_matches_sql(job.result(), source, spec_sql("fct_game_events_incremental"))


def test_incremental_step_retains_prefilter_false_positives(
    spark, source, tmp_path, monkeypatch
):
    monkeypatch.setattr("playmart.storage.partitions.SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr("playmart.operators.sieve._MOST_WORDS", 1)
    job = EventFact(spark, source, str(tmp_path / "target"))
    assert job.catch_up()
    assert_matches_sql(job.result(), source, spec_sql("fct_game_events_incremental"))


def simulate_interrupted_run(warehouse):
    """Leave a run with the event fact written but unpublished and the funnel not started."""
    completed = ["staging", "fct_sessions"]
    pending = ["fct_game_events", "funnel_sessions"]
    attempt = refresh.Attempt.begin(
        warehouse, select_models(completed + pending), AS_OF
    )
    attempt.build(select_models(completed))
    attempt.write(MODELS["fct_game_events"])
    return pending


def test_resumed_run_reuses_aggregates_and_prefilter(
    spark, source, tmp_path, monkeypatch, passes
):
    monkeypatch.setattr("playmart.operators.sieve.FEW_ROWS", 0)
    pending = simulate_interrupted_run(
        Warehouse(spark, source, str(tmp_path / "target"))
    )
    warehouse = Warehouse(spark, source, str(tmp_path / "target"))
    assert not any("/kept." in folder for folder in warehouse.store.unused_folders())
    assert 1 < passes(lambda: refresh.resume(warehouse)) < 2.5
    for mart in pending:
        assert_matches_sql(warehouse.read(mart), source, spec_sql(mart))
    assert sum("/kept." in folder for folder in warehouse.store.unused_folders()) == 3


def test_resumed_run_picks_up_events_rewritten_after_interruption(spark, tmp_path):
    source_dir = tmp_path / "a source"
    target = str(tmp_path / "target")
    source = write_source(
        source_dir,
        raw_players=[player("p")],
        raw_sessions=[session("s", "p", "2024-02-05 10:00:00", "2024-02-05 11:00:00")],
        raw_game_events=[
            event(event_id, "p", "2024-02-05 10:30:00") for event_id in "aab"
        ],
    )
    pending = simulate_interrupted_run(Warehouse(spark, source, target))
    rewritten = [
        event(event_id, "p", "2024-02-05 10:30:00", "game_started")
        for event_id in "abb"
    ]
    write_parquet_file(
        source_dir / "raw_game_events.parquet", "raw_game_events", rewritten
    )
    warehouse = Warehouse(spark, source, target)
    refresh.resume(warehouse)
    for mart in pending:
        assert_matches_sql(warehouse.read(mart), source, spec_sql(mart))


def test_build_does_not_revalidate_unchanged_data(
    spark, source, tmp_path, monkeypatch, passes
):
    monkeypatch.setattr(validation, "MARTS", ())
    strict, lenient = (Warehouse(spark, source, str(tmp_path / name)) for name in "ab")
    reports = [validation.build(strict, AS_OF)]

    def rebuild():
        warn = validation.Severity.WARN
        sources = reports[0].sources
        reports.append(validation.build(lenient, AS_OF, warn, sources=sources))

    assert 1 < passes(rebuild) < 1.5
    assert (
        reports[1].row_counts["stg_game_events"]
        == lenient.read("stg_game_events").count()
    )
    overlaps = lenient.store.read("sessions_no_overlap")
    assert_same_rows(overlaps.select("session_id_1", "session_id_2"), [("s", "t")])
    assert reports[1].results == validation.validate(lenient).results


def test_build_revalidates_data_changed_in_source_or_staging(
    spark, tmp_path, monkeypatch
):
    view = MODELS["stg_players"]
    columns = ("lower(player_id) AS player_id", *view.staging.columns[1:])
    view = replace(view, staging=replace(view.staging, columns=columns))
    monkeypatch.setitem(MODELS, view.name, view)
    monkeypatch.setattr(validation, "VIEWS", (view,))

    source = write_source(tmp_path / "source", raw_players=[player("p"), player("P")])
    warehouse = Warehouse(spark, source, str(tmp_path / "target"))
    first = validation.build(warehouse, AS_OF)
    assert (first.status("raw_players"), first.status("stg_players")) == (
        "passed",
        "failed",
    )

    write_parquet_file(
        tmp_path / "source/raw_players.parquet", "raw_players", [player("p")] * 2
    )
    second = validation.build(warehouse, AS_OF, sources=first.sources)
    assert (second.status("raw_players"), second.status("stg_players")) == (
        "failed",
        "skipped",
    )
