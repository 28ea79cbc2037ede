"""Filtered and deduplicated subsets of the staging models, shared across reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from playmart.functions.clock import DAY, date_of, duration
from playmart.functions.identity import fingerprint
from playmart.functions.payload import with_fields
from playmart.operators.joins import lookup
from playmart.operators.rows import with_pushdown_barrier

MAX_VALID_SESSION_SECONDS = DAY


def filter_dated_players(players: DataFrame) -> DataFrame:
    """Return player rows with a non-null ``player_id`` and ``first_seen_at``."""
    return _filter_non_null_player_and_time(players, "first_seen_at")


def first_seen_dates(players: DataFrame) -> DataFrame:
    """Return the earliest ``first_seen_date`` per ``player_id``, omitting players without one."""
    earliest_date = date_of(F.min("first_seen_at")).alias("first_seen_date")
    return filter_dated_players(players).groupBy("player_id").agg(earliest_date)


def with_difficulty(df: DataFrame, players: DataFrame) -> DataFrame:
    """Left join each row to every distinct difficulty of its player; unknown players get null."""
    difficulties = players.select("player_id", "difficulty_selected").distinct()
    return lookup(df, difficulties, ["player_id"])


def is_valid_session() -> Column:
    """Check that a session has a player and both timestamps and lasts 0-24 hours; may be null."""
    start = col("session_start_at")
    latest_end = start + duration(MAX_VALID_SESSION_SECONDS)
    return isnotnull("player_id") & col("session_end_at").between(start, latest_end)


def filter_valid_sessions(sessions: DataFrame) -> DataFrame:
    """Return valid sessions, including duplicates."""
    return with_pushdown_barrier(sessions, "session_start_at", "session_end_at").filter(
        is_valid_session()
    )


def usable_sessions(sessions: DataFrame) -> DataFrame:
    """Return valid, deduplicated sessions for use in duration metrics."""
    return filter_valid_sessions(sessions).distinct()


def filter_started_sessions(sessions: DataFrame) -> DataFrame:
    """Return sessions with a non-null ``player_id`` and start time, regardless of end time."""
    return _filter_non_null_player_and_time(sessions, "session_start_at")


def active_days(sessions: DataFrame) -> DataFrame:
    """Return distinct (``player_id``, ``session_date``) pairs, based on session start time."""
    session_date = date_of("session_start_at").alias("session_date")
    return (
        filter_started_sessions(sessions).select("player_id", session_date).distinct()
    )


def placed_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null ``player_id`` and ``event_at``."""
    return _filter_non_null_player_and_time(events, "event_at")


def has_event_name(*event_names: str) -> Column:
    """Check whether ``event_name`` is one of the given names."""
    return col("event_name").isin(*event_names)


def replace_payload_with_fingerprint(events: DataFrame) -> DataFrame:
    """Replace the event payload, which can be many kilobytes, with a ``fingerprint`` column."""
    return events.withColumn("fingerprint", fingerprint(["properties"])).drop(
        "properties"
    )


def distinct_events(
    events: DataFrame, fields: Sequence[str] = (), of: Sequence[str] = ()
) -> DataFrame:
    """Drop exact duplicates from staged events, keeping only the given payload fields.

    If only some event names carry those fields, list them in ``of`` to skip parsing other payloads.
    """
    return replace_payload_with_fingerprint(with_fields(events, fields, of)).distinct()


def _filter_non_null_player_and_time(df: DataFrame, time_col: str) -> DataFrame:
    return with_pushdown_barrier(df, time_col).filter(
        f"player_id IS NOT NULL AND {time_col} IS NOT NULL"
    )
