"""Detect overlapping or invalid sessions and estimate corrected end times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, least, when

from playmart.analytics.visits import (
    VISIT_GAP_SECONDS,
    merge_visit_fragments,
    build_visit_fragments,
)
from playmart.functions.clock import HOUR, duration, time_bucket
from playmart.models.subsets import (
    is_valid_session,
    has_event_name,
    placed_events,
    filter_started_sessions,
    usable_sessions,
)
from playmart.operators.joins import lookup, union_all
from playmart.operators.rows import with_pushdown_barrier, explode_variants
from playmart.operators.running import (
    RunningAggregate,
    time_chunks,
    with_running_aggregates,
)
from playmart.operators.span_join import SpanJoin
from playmart.storage.scratch import materialize

_SESSION_VISIT_JOIN = SpanJoin(
    "player_id", "session_start_at", "reach_from", "ended_at"
)


def count_session_overlaps(sessions: DataFrame) -> DataFrame:
    """Return distinct usable sessions that overlap others of the same player, with overlap counts.

    A session's count is the number of sessions that start before it ends, minus those that have
    ended by its start, minus one for itself. Using two running counts avoids enumerating pairs,
    which is quadratic in the number of sessions.
    """
    nonempty_sessions = usable_sessions(sessions).filter(
        "session_start_at < session_end_at"
    )
    boundaries = explode_variants(
        [
            {"at": col("session_start_at"), "opens": True},
            {"at": col("session_end_at"), "opens": False},
        ]
    )
    is_start = col("opens")
    timeline = with_running_aggregates(
        nonempty_sessions.select("*", boundaries),
        ["player_id"],
        order=["at", "opens"],
        chunk=time_bucket("at", HOUR),
        opened=RunningAggregate(F.sum, is_start.cast("int")),
        closed=RunningAggregate(F.sum, (~is_start).cast("int")),
    )
    overlap_count = F.sum(when(is_start, -col("closed")).otherwise(col("opened"))) - 1
    session_overlaps = timeline.groupBy(*sessions.columns).agg(
        overlap_count.alias("overlapping_sessions")
    )
    return session_overlaps.filter("overlapping_sessions > 0")


def estimate_session_ends(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Return distinct started sessions with no valid end, their ``problem`` and an estimated end.

    The estimate is the last event time of the visit that is in progress at session start or begins
    within the visit gap after it. It is capped at the player's next game close or session start,
    so it never overlaps a later session. ``estimated_end_at`` is null if no visit matches.
    """
    problem = (
        when(isnull("session_end_at"), "no_end")
        .when(col("session_end_at") < col("session_start_at"), "ends_before_start")
        .when(~is_valid_session(), "too_long")
    )
    started_sessions = with_pushdown_barrier(
        filter_started_sessions(sessions), "session_end_at"
    )
    close_events = placed_events(events).filter(has_event_name("game_closed"))
    boundaries = union_all(
        [
            started_sessions.withColumns(
                {"problem": problem, "at": col("session_start_at")}
            ),
            close_events.select("player_id", col("event_at").alias("at")),
        ]
    )
    boundary_times = materialize(boundaries.select("player_id", "at").distinct())
    next_boundary_agg = RunningAggregate(F.min, "at", backward=True, exclusive=True)
    next_boundaries = with_running_aggregates(
        boundary_times,
        ["player_id"],
        ["at"],
        time_chunks("at"),
        next_stop=next_boundary_agg,
    )
    invalid_sessions = lookup(
        boundaries.dropna(subset="problem").distinct(),
        next_boundaries,
        ["player_id", "at"],
    )

    visits = merge_visit_fragments(
        build_visit_fragments(placed_events(events), {}), []
    ).select(
        "player_id",
        (col("started_at") - duration(VISIT_GAP_SECONDS)).alias("reach_from"),
        "ended_at",
    )
    estimated_end = when(isnotnull("ended_at"), least("ended_at", "next_stop"))
    return _SESSION_VISIT_JOIN.first_span(invalid_sessions, materialize(visits)).select(
        *sessions.columns, "problem", estimated_end.alias("estimated_end_at")
    )
