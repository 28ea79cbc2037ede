"""Predefined queries that replay a source through a streaming job, restarting it partway."""

from pyspark.sql import DataFrame, SparkSession

from playmart.storage.scratch import new_scratch_path
from playmart.streaming import counts, ingest, matching, progress, streaks, visits
from playmart.streaming.job import StreamJob
from playmart.streaming.replay import replay


def stream_stage_events(spark: SparkSession, source: str) -> DataFrame:
    """Stage events as they arrive, removing duplicates and invalid rows.

    Consumers get clean events without waiting for the nightly refresh.
    """
    return _get_replay_result(ingest.StagedEvents, spark, source)


def stream_source_checks(spark: SparkSession, source: str) -> DataFrame:
    """Run the row-level source checks on each load of events and flag alerts.

    This detects a broken client in its first load.
    """
    return _get_replay_result(ingest.SourceChecks, spark, source)


def stream_event_counts_hourly(spark: SparkSession, source: str) -> DataFrame:
    """Count distinct events and players per hour for on-time deliveries.

    Quarantining late rows limits the job's state to two days.
    """
    return _get_replay_result(counts.HourlyEventCounts, spark, source)


def stream_daily_active_players(spark: SparkSession, source: str) -> DataFrame:
    """Count daily active players and sessions per segment, updating as sessions arrive."""
    return _get_replay_result(counts.DailyActives, spark, source)


def stream_event_session_match(spark: SparkSession, source: str) -> DataFrame:
    """Join event deliveries to session deliveries, regardless of which arrives first.

    A session is reported only when it ends, so its events usually arrive before it.
    """
    return _get_replay_result(matching.EventSessionMatches, spark, source)


def stream_player_progress(spark: SparkSession, source: str) -> DataFrame:
    """Build a live profile of each player's activity, progress and game version."""
    return _get_replay_result(progress.PlayerProgress, spark, source)


def stream_sessions_from_events(spark: SparkSession, source: str) -> DataFrame:
    """Sessionize events into visits based on inactivity gaps.

    Visits also cover activity whose session record never arrives.
    """
    return _get_replay_result(visits.Visits, spark, source)


def stream_death_streaks(spark: SparkSession, source: str) -> DataFrame:
    """Detect streaks of three or more deaths without progress, a sign of player frustration."""
    return _get_replay_result(streaks.DeathStreaks, spark, source)


def _get_replay_result(
    job_cls: type[StreamJob], spark: SparkSession, source: str
) -> DataFrame:
    return replay(job_cls, spark, source, new_scratch_path(spark, "stream")).result()
