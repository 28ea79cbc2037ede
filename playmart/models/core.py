"""The core marts: the player dimension and the session and event facts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, expr, lit, when

from playmart.functions.clock import SECOND, date_of, days_between, time_bucket
from playmart.functions.payload import EVENT_NAMES
from playmart.functions.ratios import rounded_ratio
from playmart.models.attribution import EVENT_SESSION_JOIN, SESSION_SPAN_COLUMNS
from playmart.operators.joins import lookup
from playmart.operators.rows import first_row_per_group, nulls_last, repeat_rows
from playmart.operators.sieve import Sieve, Sifted
from playmart.operators.span_join import SpanJoin
from playmart.storage.scratch import materialize

PLAYER_ATTRIBUTES = ("country_code", "language_code", "difficulty_selected")

_COUNTED_EVENTS = {
    "deaths_count": "player_died",
    "enemies_killed": "enemy_killed",
    "chapters_completed": "chapter_completed",
}


def player_dimension(
    players: DataFrame, sessions: DataFrame, as_of: datetime
) -> DataFrame:
    """Build the player dimension with lifetime session totals and recency in days at ``as_of``."""
    return with_recency(player_lifetimes(players, sessions), as_of)


def player_lifetimes(players: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add lifetime session metrics to each player row.

    For players with no sessions, totals are 0 and the average and session timestamps are null.
    """
    lifetime_metrics = sessions.groupBy("player_id").agg(
        avg("session_duration_minutes").alias("avg_session_duration_minutes"),
        F.min("session_start_at").alias("first_session_at"),
        F.max("session_start_at").alias("last_session_at"),
        count("*").alias("total_sessions"),
        F.sum("session_duration_minutes").alias("total_playtime_minutes"),
        count_distinct(date_of("session_start_at")).alias("active_days"),
    )
    zero_fill_columns = ["total_sessions", "total_playtime_minutes", "active_days"]
    return lookup(players, lifetime_metrics, ["player_id"]).fillna(0, zero_fill_columns)


def with_recency(lifetime_metrics: DataFrame, as_of: datetime) -> DataFrame:
    """Add the days from each player's first-seen date and last session to ``as_of``."""
    as_of_date = lit(as_of.date())
    return lifetime_metrics.select(
        "*",
        days_between("first_seen_at", as_of_date).alias("days_since_first_seen"),
        days_between("last_session_at", as_of_date).alias("days_since_last_session"),
    )


def with_player_attributes(df: DataFrame, players: DataFrame) -> DataFrame:
    """Left join player attributes, giving one row per matching player row or nulls if unmatched."""
    return lookup(df, players.select("player_id", *PLAYER_ATTRIBUTES), ["player_id"])


def session_fact(
    players: DataFrame, sessions: DataFrame, event_aggregates: DataFrame
) -> DataFrame:
    """Build the session fact with player attributes and event counts for each session's time span.

    ``event_aggregates`` comes from :func:`~playmart.models.attribution.aggregate_session_events`
    and is grouped by session id, so rows with the same id share counts and null ids get none.
    """
    documented_type_count = expr(
        " + ".join(f"int(sum({name}) > 0)" for name in EVENT_NAMES)
    )
    event_counts = event_aggregates.groupBy("session_id").agg(
        (documented_type_count + count_distinct("other_name")).alias(
            "unique_event_types"
        ),
        F.min("first_at").alias("first_event_at"),
        F.max("last_at").alias("last_event_at"),
        F.sum("events").alias("total_events"),
        *(F.sum(event).alias(name) for name, event in _COUNTED_EVENTS.items()),
    )
    minutes = col("session_duration_minutes")
    events_per_minute = when(
        minutes > 0, rounded_ratio("total_events", minutes)
    ).otherwise(0.0)
    # Collapse duplicate player rows into a count before the join, then expand them afterwards.
    distinct_players = players.groupBy("player_id", *PLAYER_ATTRIBUTES).agg(
        count("*").alias("copies")
    )
    return (
        lookup(
            lookup(sessions, distinct_players, ["player_id"]),
            event_counts,
            ["session_id"],
        )
        .fillna({"copies": 1, **dict.fromkeys(["total_events", *_COUNTED_EVENTS], 0)})
        .withColumn("events_per_minute", events_per_minute)
        .transform(repeat_rows, "copies", spread=False)
    )


def repeated_ids(events: DataFrame) -> Sieve:
    """Build an approximate membership filter for duplicate event ids."""
    return Sieve.of_repeats(events, ["event_id"])


def contested_events(events: DataFrame) -> Sifted:
    """Materialize events with duplicate ids, plus a few false positives, in a scratch table."""
    return repeated_ids(events).sift(events, "event_id").stored()


def event_fact(
    players: DataFrame,
    sessions: DataFrame,
    events: DataFrame,
    span_join: SpanJoin = EVENT_SESSION_JOIN,
    duplicate_candidates: Sifted | None = None,
) -> DataFrame:
    """Build one row per event id with its session, player attributes and time since session start.

    If an id has multiple event, session or player rows, keep the first by session start, session
    id and then the remaining columns, so the result is independent of input order. Joins never fan
    out: sessions and players are reduced to one candidate before they are joined.

    Only potential duplicates are shuffled by id. All other rows are shuffled once, by date range.
    Scan tasks sort their events; see :func:`~playmart.storage.writing.limit_scan_partition_size`.
    Pass a precomputed :func:`contested_events` result as ``duplicate_candidates`` to reuse it.
    """
    payload_columns = ("event_name", "platform", "game_version", "properties")
    player_attributes = players.select("player_id", *PLAYER_ATTRIBUTES)
    deduped_players = first_row_per_group(
        player_attributes, ["player_id"], nulls_last(*PLAYER_ATTRIBUTES)
    )
    spans = sessions.select(*SESSION_SPAN_COLUMNS)
    span_join = span_join.fitted_to(spans)
    duplicate_candidates = duplicate_candidates or contested_events(events)
    attributed_candidates = span_join.first_span_of_few(
        duplicate_candidates.rows, spans, ["session_id"]
    )
    deduped_events = first_row_per_group(
        materialize(lookup(attributed_candidates, deduped_players, ["player_id"])),
        ["event_id"],
        nulls_last(
            "session_start_at", "session_id", "event_at", "player_id", *payload_columns
        ),
    )
    unique_events = span_join.first_span_and_owner(
        events.filter(~duplicate_candidates.passes),
        spans,
        deduped_players,
        ["session_id"],
        alike=payload_columns,
    )
    all_events = unique_events.unionByName(deduped_events)
    offset_seconds = time_bucket("event_at", SECOND) - time_bucket(
        "session_start_at", SECOND
    )
    return all_events.select(
        "event_id",
        "event_at",
        "player_id",
        "session_id",
        *payload_columns,
        *PLAYER_ATTRIBUTES,
        "session_start_at",
        "session_end_at",
        offset_seconds.alias("seconds_since_session_start"),
    )
