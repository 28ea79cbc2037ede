"""Consistency audits across events, sessions and marts."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    greatest,
    isnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from playmart.functions.clock import HOUR, date_of, seconds_between, time_bucket_start
from playmart.functions.ratios import ratio, sum_if
from playmart.models.attribution import (
    EVENT_SESSION_JOIN,
    SESSION_SPAN_COLUMNS,
    with_first_session,
)
from playmart.models.subsets import (
    distinct_events,
    has_event_name,
    placed_events,
    filter_valid_sessions,
    usable_sessions,
    replace_payload_with_fingerprint,
)
from playmart.operators.joins import lookup, union_all
from playmart.operators.running import (
    RunningAggregate,
    time_chunks,
    with_running_aggregates,
)
from playmart.quality.checks import RelationReader
from playmart.storage.scratch import materialize

# Totals reported by game_closed: metric -> (payload field, event whose count should match it).
_REPORTED_TOTALS = {
    "deaths": ("total_deaths", "player_died"),
    "kills": ("total_enemies_killed", "enemy_killed"),
    "chapters": ("chapters_completed", "chapter_completed"),
}


def count_attribution_outcomes(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Count daily event rows matching one, several or no sessions, with a reason if unmatched."""
    capped_match_count = least("holders", lit(2)).alias("holders")
    player_days = (
        EVENT_SESSION_JOIN.with_holders(
            events.select("player_id", "event_at"), sessions
        )
        .groupBy(
            "player_id", date_of("event_at").alias("event_date"), capped_match_count
        )
        .agg(F.count("*").alias("events"))
    )
    outcome = (
        when(col("event_date").isNull(), "no_time")
        .when(col("player_id").isNull(), "no_player_id")
        .when(col("holders") == 2, "several_sessions")
        .when(col("holders") == 1, "one_session")
        .when(col("has_sessions"), "outside_sessions")
        .otherwise("no_sessions")
    )
    session_players = sessions.select(
        "player_id", lit(True).alias("has_sessions")
    ).distinct()
    daily_total = F.sum("events").over(Window.partitionBy("event_date"))
    return (
        lookup(player_days, session_players, ["player_id"])
        .groupBy("event_date", outcome.alias("outcome"))
        .agg(F.sum("events").alias("events"), F.count("player_id").alias("players"))
        .withColumn("share", ratio("events", daily_total))
    )


def find_orphan_events(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Return distinct events outside all valid sessions, with the player's nearest session.

    ``side`` indicates whether the event is before or after that session. Ties go to the preceding
    session, then to the lowest session id. If the player has no valid session, ``session_id``,
    ``side`` and ``gap_seconds`` are null.
    """
    valid_sessions = filter_valid_sessions(sessions).select(*SESSION_SPAN_COLUMNS)
    session_starts = valid_sessions.distinct().withColumn(
        "event_at", col("session_start_at")
    )
    attributed = with_first_session(
        valid_sessions, replace_payload_with_fingerprint(placed_events(events))
    )
    orphans = materialize(
        attributed.filter("session_start_at IS NULL")
        .distinct()
        .select("event_id", "player_id", "event_at")
    )
    is_event = col("session_start_at").isNull()

    def build_candidate(rank: Column, boundary_col: str) -> Column:
        tiebreakers = (isnull("session_id").alias("unnamed"), "session_id")
        return when(
            ~is_event,
            struct(rank.alias("rank"), *tiebreakers, col(boundary_col).alias("edge")),
        )

    latest_end_first = time_bucket_start(lit(0), HOUR) - col("session_end_at")
    timeline = with_running_aggregates(
        union_all([orphans, session_starts]),
        ["player_id"],
        order=["event_at"],
        chunk=time_chunks("event_at"),
        behind=RunningAggregate(
            F.min, build_candidate(latest_end_first, "session_end_at")
        ),
        ahead=RunningAggregate(
            F.min, build_candidate(col("event_at"), "session_start_at"), backward=True
        ),
    )

    def build_gap_struct(session_col: str, side: str, gap: Column) -> Column:
        fields = (
            gap.alias("gap"),
            lit(side).alias("side"),
            f"{session_col}.session_id",
        )
        return when(col(session_col).isNotNull(), struct(*fields))

    nearest = least(
        build_gap_struct("behind", "after", seconds_between("behind.edge", "event_at")),
        build_gap_struct("ahead", "before", seconds_between("event_at", "ahead.edge")),
    )
    return (
        timeline.filter(is_event)
        .withColumn("nearest", nearest)
        .select(
            *orphans.columns,
            "nearest.session_id",
            "nearest.side",
            col("nearest.gap").cast("double").alias("gap_seconds"),
        )
    )


def reconcile_session_totals(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Compare reported totals with received event counts for each valid, closed session.

    ``status`` is the first that applies: ``lost`` if events are missing, ``extra`` if there are too
    many, ``unknown`` if a total was not reported, otherwise ``agrees``.
    """
    fields = [field for field, _ in _REPORTED_TOTALS.values()]
    event_names = ["game_closed", *(name for _, name in _REPORTED_TOTALS.values())]
    relevant_events = placed_events(events).filter(has_event_name(*event_names))
    relevant_events = distinct_events(relevant_events, fields, of=["game_closed"])
    valid_sessions = usable_sessions(sessions)
    event_counts = EVENT_SESSION_JOIN.tally(
        relevant_events, valid_sessions, labels=["event_name"], maxima=fields
    )

    totals = {}
    for metric, (field, event_name) in _REPORTED_TOTALS.items():
        totals[f"reported_{metric}"] = F.max(field)
        totals[f"counted_{metric}"] = sum_if(has_event_name(event_name), "points")
    pairs = [
        (col(f"reported_{name}"), col(f"counted_{name}")) for name in _REPORTED_TOTALS
    ]
    status = (
        when(reduce(or_, (reported > count for reported, count in pairs)), "lost")
        .when(reduce(or_, (reported < count for reported, count in pairs)), "extra")
        .when(reduce(or_, (reported.isNull() for reported, _ in pairs)), "unknown")
        .otherwise("agrees")
    )
    return (
        event_counts.groupBy(*sessions.columns)
        .agg(
            bool_or(has_event_name("game_closed")).alias("closed"),
            *(total.alias(name) for name, total in totals.items()),
        )
        .filter("closed")
        .select(
            "session_id",
            "player_id",
            "session_start_at",
            *totals,
            status.alias("status"),
        )
    )


def mart_totals_by_day(read: RelationReader) -> DataFrame:
    """Compare session and event totals per start date across staged sessions and four marts.

    Totals diverge on duplicate rows or overlapping sessions, which each mart counts differently.
    """
    start_date = date_of("session_start_at").alias("session_date")
    attributed = read("fct_game_events").filter("session_start_at IS NOT NULL")
    total = col("total_sessions")
    source_counts = [
        read("stg_sessions")
        .groupBy(start_date)
        .agg(count_distinct("session_id").alias("staged_sessions")),
        read("fct_sessions").select(
            start_date,
            lit(1).alias("fact_rows"),
            col("total_events").alias("session_fact_events"),
        ),
        read("daily_active_players").select(
            "session_date", total.alias("daily_active_total")
        ),
        read("funnel_sessions").select("session_date", total.alias("funnel_total")),
        attributed.select(start_date, lit(1).alias("event_fact_events")),
    ]
    session_cols = (
        "staged_sessions",
        "fact_rows",
        "daily_active_total",
        "funnel_total",
    )
    event_cols = ("session_fact_events", "event_fact_events")
    return (
        union_all(source_counts)
        .groupBy("session_date")
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in (*session_cols, *event_cols)
            )
        )
        .withColumn("sessions_agree", least(*session_cols) == greatest(*session_cols))
        .withColumn("events_agree", least(*event_cols) == greatest(*event_cols))
    )
