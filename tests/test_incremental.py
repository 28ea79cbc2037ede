"""Tests for jobs that apply deliveries incrementally."""

import pytest

from playmart.concurrency import map_concurrently
from playmart.incremental.marts import (
    DailyActivePlayers,
    EventFact,
    MartJob,
    PlayerDimension,
    Retention,
    SessionFact,
    SessionFunnel,
)
from playmart.incremental.players import CurrentPlayers, PlayerHistory
from playmart.models.staging import PLAYERS
from playmart.period import AS_OF
from playmart.plans import refresh, validation
from playmart.plans.warehouse import Warehouse
from playmart.specs import spec_sql
from playmart.storage.tables import TableStore
from tests.compare import assert_matches_sql, assert_same_rows
from tests.made_up import (
    at,
    make_delivery_row,
    event,
    player,
    session,
    write_parquet_file,
    write_source,
)

STATEMENTS = {
    SessionFact: "fct_sessions_incremental",
    EventFact: "fct_game_events_incremental",
    DailyActivePlayers: "daily_active_players_incremental",
    SessionFunnel: "funnel_sessions_incremental",
    PlayerDimension: "dim_players_incremental",
    Retention: "retention_incremental",
    CurrentPlayers: "players_upsert",
    PlayerHistory: "players_history",
}


@pytest.fixture
def source(tmp_path):
    """Write three days of activity and a correction moving session one to an unmatched event."""
    days = ["2024-02-05", "2024-02-06", "2024-02-07"]
    return write_source(
        tmp_path / "source",
        raw_players=[player("p")],
        raw_sessions=[
            session(day, "p", f"{day} 10:00:00", f"{day} 11:00:00") for day in days
        ],
        raw_game_events=[
            event(day, "p", f"{day} 10:30:00") for day in [*days, "2024-02-09"]
        ],
        session_deliveries=[
            make_delivery_row(
                1,
                9,
                session(days[0], "p", "2024-02-09 10:00:00", "2024-02-09 11:00:00"),
            )
        ],
        player_deliveries=[
            make_delivery_row(1, 9, player("p", language="de")),
            make_delivery_row(2, 9, player(None, country="pl")),
            make_delivery_row(3, 10, player("p", language="EN")),
        ],
    )


def test_prefiltering_large_tables_preserves_results(
    spark, tangled_source, tmp_path, monkeypatch
):
    monkeypatch.setattr("playmart.storage.partitions.SMALL_TABLE_BYTES", 0)

    def assert_job_matches_spec(job_cls):
        job = job_cls(spark, tangled_source, str(tmp_path / job_cls.table))
        job.catch_up_in_steps(2)
        assert_matches_sql(job.result(), tangled_source, spec_sql(STATEMENTS[job_cls]))

    map_concurrently(spark, assert_job_matches_spec, [EventFact, SessionFunnel])


def test_validation_sees_incremental_changes_until_full_refresh(spark, tmp_path):
    def open_warehouse():
        return Warehouse(spark, source, target)

    deliveries = [make_delivery_row(1, 9, player("p", country=None))]
    target = str(tmp_path / "target")
    source = write_source(
        tmp_path, raw_players=[player("p")], player_deliveries=deliveries
    )
    PlayerDimension(spark, source, target).catch_up()
    (failure,) = validation.validate(open_warehouse()).failed("dim_players")
    assert failure.column_name == "country_code"

    refresh.run(open_warehouse(), AS_OF, ["staging", "dim_players"])
    assert open_warehouse().read("dim_players").first().country_code == "US"
    assert PlayerDimension(spark, source, target).catch_up()
    assert open_warehouse().read("dim_players").first().country_code is None


def test_applies_partial_and_out_of_order_loads(spark, tmp_path):
    batches = [
        [
            make_delivery_row(3, 10, player("p", country="de")),
            make_delivery_row(4, 10, player(None)),
        ],
        [
            make_delivery_row(2, 10, player("p", country="fr")),
            make_delivery_row(5, 10, player("q")),
        ]
        + [make_delivery_row(1, 9, player("p", country="pl"))],
    ]
    write_parquet_file(tmp_path / "raw_players.parquet", "raw_players", [player("p")])
    for table in ("raw_sessions", "session_deliveries"):
        write_parquet_file(tmp_path / f"{table}.parquet", table, [])
    job_classes = (CurrentPlayers, PlayerDimension, PlayerHistory)
    jobs = [
        job_cls(spark, str(tmp_path), str(tmp_path / job_cls.table))
        for job_cls in job_classes
    ]
    for batch_id, rows in enumerate(batches):
        write_parquet_file(
            tmp_path / f"player_deliveries.parquet/{batch_id}.parquet",
            "player_deliveries",
            rows,
        )
        assert all(map_concurrently(spark, lambda job: job.catch_up(), jobs))

    current = [("p", "DE"), ("q", "US")]
    for job, expected in zip(
        jobs, [current, current, [*current, ("p", "US"), ("p", "PL")]]
    ):
        assert_same_rows(job.result().select("player_id", "country_code"), expected)
        assert job.rejected(PLAYERS).count() == 1


def test_catch_up_is_atomic_and_idempotent(spark, source, tmp_path, monkeypatch):
    def create_job():
        return PlayerHistory(spark, source, str(tmp_path / "target"))

    def fail_commit(*args, **kwargs):
        raise OSError("made-up outage")

    assert not create_job().catch_up(through=at("2024-04-08"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(TableStore, "commit", fail_commit)
        create_job().catch_up()
    assert create_job().result().count() == 1

    assert create_job().catch_up()
    assert not create_job().catch_up()
    assert not create_job().catch_up(through=at("2024-04-09 12:00:00"))
    versions_df = (
        create_job().result().select("version_no", "language_code", "is_current")
    )
    assert_same_rows(versions_df, [(1, "en", False), (2, "de", False), (3, "en", True)])
    assert create_job().rejected(PLAYERS).collect() == [
        make_delivery_row(2, 9, player(None, country="pl"))
    ]
