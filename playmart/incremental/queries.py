"""Predefined queries over a source's deliveries. The jobs write to a scratch target."""

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from playmart.incremental import marts, players, reports
from playmart.incremental.job import IncrementalJob
from playmart.models.staging import EVENTS, PLAYERS, SESSIONS
from playmart.period import AS_OF, LAST_DAY
from playmart.plans.scratch import get_scratch_catalog_options
from playmart.storage.scratch import new_scratch_path

INCREMENTS = 2

Job = TypeVar("Job", bound=IncrementalJob)


def players_upsert(spark: SparkSession, source: str) -> DataFrame:
    """Upsert all deliveries and return the current row for each player.

    Applications need one row per player, even when the raw table contains duplicates.
    """
    return _run_incremental_job(players.CurrentPlayers, spark, source).result()


def players_history(spark: SparkSession, source: str) -> DataFrame:
    """Return every version of each player's settings with its validity period (SCD Type 2).

    This allows past activity to be reported with the settings in effect at the time.
    """
    return _run_incremental_job(players.PlayerHistory, spark, source).result()


def fct_sessions_incremental(spark: SparkSession, source: str) -> DataFrame:
    """Build the session fact table from the raw tables, then update it incrementally.

    Late-arriving events and corrections are applied to old sessions without a full table rewrite.
    """
    return _run_incremental_job(marts.SessionFact, spark, source).result()


def fct_game_events_incremental(spark: SparkSession, source: str) -> DataFrame:
    """Build the event fact table from the raw tables, then update it incrementally.

    Only dates with changed events are written, which matters because this is the largest table.
    """
    return _run_incremental_job(marts.EventFact, spark, source).result()


def daily_active_players_incremental(spark: SparkSession, source: str) -> DataFrame:
    """Build the daily-active mart from the raw tables, then refresh it incrementally by date."""
    return _run_incremental_job(marts.DailyActivePlayers, spark, source).result()


def dim_players_incremental(spark: SparkSession, source: str) -> DataFrame:
    """Build the player dimension from the raw tables, then refresh it incrementally by player."""
    return _run_incremental_job(marts.PlayerDimension, spark, source).result()


def funnel_sessions_incremental(spark: SparkSession, source: str) -> DataFrame:
    """Build the funnel mart from the raw tables, then refresh it incrementally by date."""
    return _run_incremental_job(marts.SessionFunnel, spark, source).result()


def retention_incremental(spark: SparkSession, source: str) -> DataFrame:
    """Build the retention mart from the raw tables, then update it for changed players."""
    return _run_incremental_job(marts.Retention, spark, source).result()


def sessions_point_in_time(spark: SparkSession, source: str) -> DataFrame:
    """Join delivered sessions to the player settings known at session start.

    The point-in-time join prevents future data from leaking into model features.
    """
    return players.join_sessions_point_in_time(
        PLAYERS.read(spark, source),
        PLAYERS.read_deliveries(spark, source),
        SESSIONS.read_deliveries(spark, source),
    )


def daily_active_restatements(spark: SparkSession, source: str) -> DataFrame:
    """Return the published daily-active metrics changed by late-arriving or corrected sessions.

    Consumers of the previously published values need to be notified.
    """
    return reports.find_restatements(
        PLAYERS.read(spark, source),
        SESSIONS.read(spark, source),
        SESSIONS.read_deliveries(spark, source),
        LAST_DAY,
    )


def delivery_lateness(spark: SparkSession, source: str) -> DataFrame:
    """Report the arrival delay of the sessions and events in each load.

    This shows how long to wait before treating a day's metrics as final.
    """
    timestamps_by_table = {
        staging.raw.deliveries: staging.read_deliveries(spark, source).selectExpr(
            "loaded_at", f"{time_col} AS happened_at"
        )
        for staging, time_col in ((SESSIONS, "session_end_at"), (EVENTS, "event_at"))
    }
    return reports.compute_lateness(timestamps_by_table)


def _run_incremental_job(job_cls: type[Job], spark: SparkSession, source: str) -> Job:
    options = (
        {"as_of": AS_OF, **get_scratch_catalog_options(spark)}
        if issubclass(job_cls, marts.MartJob)
        else {}
    )
    job = job_cls(spark, source, new_scratch_path(spark, "incremental"), **options)
    job.catch_up_in_steps(INCREMENTS)
    return job
