"""Predefined queries for the warehouse models and their intermediate results.

Queries named after a model build it in a scratch warehouse, register it in the Spark session
catalog and return the stored result.
"""

from pyspark.sql import DataFrame, SparkSession

from playmart.models import attribution, cohorts, core, daily
from playmart.models.staging import EVENTS, PLAYERS, SESSIONS
from playmart.plans.scratch import build_scratch_warehouse


def stg_players(spark: SparkSession, source: str) -> DataFrame:
    """Return players with parsed first-seen timestamps and case-normalized codes.

    All downstream models read players through this view, so the cleaning is defined once.
    """
    return _build_and_read_model(spark, source, "stg_players")


def stg_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Return sessions with parsed start and end timestamps and their duration in minutes.

    Invalid sessions are kept so data quality checks can count them and reports can filter them.
    """
    return _build_and_read_model(spark, source, "stg_sessions")


def stg_game_events(spark: SparkSession, source: str) -> DataFrame:
    """Return events with parsed timestamps and unmodified payloads.

    This model is a view to avoid copying the largest table.
    """
    return _build_and_read_model(spark, source, "stg_game_events")


def dim_players(spark: SparkSession, source: str) -> DataFrame:
    """Return players with lifetime totals and recency.

    Supports player-level analysis without scanning sessions.
    """
    return _build_and_read_model(spark, source, "dim_players")


def fct_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Return sessions with player attributes and event counts.

    Supports engagement analysis without scanning events.
    """
    return _build_and_read_model(spark, source, "fct_sessions")


def fct_game_events(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per event id, with its session and player attributes.

    Raw events have no session id and may repeat; this model attributes and deduplicates them.
    """
    return _build_and_read_model(spark, source, "fct_game_events")


def daily_active_players(spark: SparkSession, source: str) -> DataFrame:
    """Return active players, sessions and playtime per day, platform, country and difficulty.

    These are the game's top-level health metrics.
    """
    return _build_and_read_model(spark, source, "daily_active_players")


def funnel_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Count sessions reaching each funnel step per day, platform, country and difficulty.

    Shows how much of each day's activity results in game progression.
    """
    return _build_and_read_model(spark, source, "funnel_sessions")


def retention(spark: SparkSession, source: str) -> DataFrame:
    """Return cohort retention relative to each cohort's first active day.

    Shows how quickly each day's new players churn.
    """
    return _build_and_read_model(spark, source, "retention")


def retention_full(spark: SparkSession, source: str) -> DataFrame:
    """Return cohort retention relative to total cohort size.

    Including players with no sessions makes cohorts comparable.
    """
    players = PLAYERS.read(spark, source)
    sessions = SESSIONS.read(spark, source)
    return cohorts.retention_of_whole_cohort(players, sessions)


def cohort_activity(spark: SparkSession, source: str) -> DataFrame:
    """Return each player's active dates with the days since their first-seen date.

    Other retention breakdowns can be aggregated from these rows.
    """
    return cohorts.cohort_activity(
        PLAYERS.read(spark, source), SESSIONS.read(spark, source)
    )


def event_session_matches(spark: SparkSession, source: str) -> DataFrame:
    """Return every matching event-session pair.

    Use these pairs to audit any count in the session fact or the funnel.
    """
    return attribution.join_events_to_sessions(
        SESSIONS.read(spark, source), EVENTS.read(spark, source)
    )


def event_first_session(spark: SparkSession, source: str) -> DataFrame:
    """Return every event row, including duplicates, with its earliest matching session.

    Unlike the event fact, this shows the session for each version of a duplicated event.
    """
    events = EVENTS.read(spark, source).select(
        "event_id", "player_id", "event_name", "event_at"
    )
    return attribution.with_first_session(SESSIONS.read(spark, source), events)


def sessions_with_players(spark: SparkSession, source: str) -> DataFrame:
    """Return sessions with player attributes, for segmentation without scanning events."""
    return core.with_player_attributes(
        SESSIONS.read(spark, source), PLAYERS.read(spark, source)
    )


def session_step_flags(spark: SparkSession, source: str) -> DataFrame:
    """Return each session with flags and counts for the funnel steps it reached.

    Use this to drill down from an unexpected funnel metric to the underlying sessions.
    """
    sessions = SESSIONS.read(spark, source)
    events = EVENTS.read(spark, source)
    return daily.step_flags(
        sessions, attribution.aggregate_session_events(sessions, events)
    )


def _build_and_read_model(spark: SparkSession, source: str, model: str) -> DataFrame:
    return build_scratch_warehouse(spark, source, [model]).read_in_order(model)
