"""Attribute events, which have no session id, to sessions by player and timestamp.

Session start and end times are inclusive, and the platform is ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from playmart.functions.payload import EVENT_NAMES
from playmart.models.subsets import has_event_name
from playmart.operators.joins import union_all
from playmart.operators.span_join import SpanJoin

EVENT_SESSION_JOIN = SpanJoin(
    key="player_id", at="event_at", start="session_start_at", end="session_end_at"
)

SESSION_SPAN_COLUMNS = ("player_id", "session_id", "session_start_at", "session_end_at")


def join_events_to_sessions(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Range join events to sessions, returning one row per matching pair of rows."""
    matches = EVENT_SESSION_JOIN.all_pairs(
        events.select("event_id", "player_id", "event_name", "event_at"),
        sessions.select(*SESSION_SPAN_COLUMNS),
    )
    return matches.select(
        "event_id",
        "session_id",
        "player_id",
        "event_name",
        "event_at",
        "session_start_at",
        "session_end_at",
    )


def with_first_session(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Add the earliest matching session's id and times to each event, or nulls if unmatched."""
    return EVENT_SESSION_JOIN.first_span(
        events, sessions.select(*SESSION_SPAN_COLUMNS), ["session_id"]
    )


def aggregate_session_events(
    sessions: DataFrame, events: DataFrame, span_join: SpanJoin = EVENT_SESSION_JOIN
) -> DataFrame:
    """Compute partial event aggregates per session row, to be merged with sum, min and max.

    ``events`` is the total count from ``first_at`` to ``last_at``. Each documented event name has
    its own count column; other names get separate rows keyed by ``other_name``. An event is
    counted in every matching session, and once for each duplicate of the session row.
    """
    return span_join.tally(events, sessions, labels=["event_name"]).select(
        *sessions.columns,
        when(~has_event_name(*EVENT_NAMES), col("event_name")).alias("other_name"),
        "first_at",
        "last_at",
        col("points").alias("events"),
        *(
            expr(f"if(event_name = '{name}', points, 0) AS {name}")
            for name in EVENT_NAMES
        ),
    )


def merge_partial_aggregates(
    sessions: DataFrame, event_aggregates: DataFrame
) -> DataFrame:
    """Merge partial event aggregates into as few rows as possible for storage.

    Each distinct session gets exactly one row with a null ``other_name``. That row's measures are
    null if no events contribute to it.
    """
    count_measures = dict.fromkeys(["events", *EVENT_NAMES], F.sum)
    measures = {"first_at": F.min, "last_at": F.max, **count_measures}
    group_columns = [name for name in event_aggregates.columns if name not in measures]
    unioned = union_all([event_aggregates, sessions])
    return unioned.groupBy(*group_columns).agg(
        *(agg_func(name).alias(name) for name, agg_func in measures.items())
    )
