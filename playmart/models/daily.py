"""The daily marts: active players and the session funnel.

The grain is date, platform and player ``segment`` (country and difficulty by default).
Each session is attributed entirely to its start date. Null dimension values form their own groups.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    when,
    zeroifnull,
)

from playmart.functions.clock import date_of
from playmart.functions.ratios import rounded_percent, rounded_ratio, sum_if
from playmart.operators.joins import lookup, union_all

SEGMENT = ("country_code", "difficulty_selected")
DAILY_DIMENSIONS = ("session_date", "platform", *SEGMENT)

FUNNEL_STEPS = (
    "game_started",
    "chapter_started",
    "checkpoint_reached",
    "chapter_completed",
    "game_closed",
)
# Steps that can occur multiple times per session, keyed by metric name.
_COUNTED_STEPS = {
    "chapters_started": "chapter_started",
    "checkpoints_reached": "checkpoint_reached",
    "chapters_completed": "chapter_completed",
}


def daily_activity(
    players: DataFrame, sessions: DataFrame, segment: Sequence[str] = SEGMENT
) -> DataFrame:
    """Compute daily active players, sessions and playtime per group, with per-player averages."""
    return activity_report(activity_totals(players, sessions, segment))


def activity_totals(
    players: DataFrame, sessions: DataFrame, segment: Sequence[str] = SEGMENT
) -> DataFrame:
    """Compute group totals for :func:`daily_activity`, additive across disjoint sets of players."""
    player_days = sessions.groupBy(
        "player_id", date_of("session_start_at").alias("session_date"), "platform"
    ).agg(
        count_distinct("session_id").alias("sessions"),
        F.sum("session_duration_minutes").alias("minutes"),
    )
    return (
        _join_player_segments(player_days, players, segment)
        .groupBy("session_date", "platform", *segment)
        .agg(
            count("player_id").alias("active_players"),
            _weighted_sum("sessions").alias("total_sessions"),
            _weighted_sum("minutes").alias("total_playtime_minutes"),
            F.sum("weight").alias("entries"),
            sum_if(isnotnull("minutes"), "weight").alias("timed_entries"),
        )
    )


def activity_report(totals: DataFrame) -> DataFrame:
    """Filter :func:`activity_totals` to groups with activity and add per-player averages."""
    minutes = when(col("timed_entries") > 0, col("total_playtime_minutes"))
    metrics = {
        "total_playtime_minutes": minutes,
        "avg_sessions_per_player": rounded_ratio("total_sessions", "entries"),
        "avg_playtime_minutes_per_player": rounded_ratio(minutes, "timed_entries"),
    }
    return (
        totals.filter("entries > 0")
        .withColumns(metrics)
        .drop("entries", "timed_entries")
    )


def step_flags(
    sessions: DataFrame, event_aggregates: DataFrame, is_merged: bool = False
) -> DataFrame:
    """Flag and count the funnel steps reached by each distinct session, in any order.

    ``event_aggregates`` comes from :func:`~playmart.models.attribution.aggregate_session_events`.
    A union with ``sessions`` keeps sessions without events while avoiding a join. Set ``is_merged``
    for the output of :func:`~playmart.models.attribution.merge_partial_aggregates`, which already
    includes those sessions and needs no shuffle.
    """
    if is_merged:
        totals = event_aggregates.filter(isnull("other_name"))
    else:
        grouped = union_all([event_aggregates, sessions]).groupBy(*sessions.columns)
        totals = grouped.agg(*(F.sum(step).alias(step) for step in FUNNEL_STEPS))
    step_counts = {step: zeroifnull(step) for step in FUNNEL_STEPS}
    counted_steps = {"game_started": "game_started", **_COUNTED_STEPS}
    return totals.select(
        *sessions.columns,
        *(
            (step_counts[step] > 0).cast("int").alias(f"has_{step}")
            for step in FUNNEL_STEPS
        ),
        *(
            step_counts[step].alias(f"{name}_count")
            for name, step in counted_steps.items()
        ),
    )


def session_funnel(
    players: DataFrame, flags: DataFrame, segment: Sequence[str] = SEGMENT
) -> DataFrame:
    """Count sessions reaching each funnel step per group, using :func:`step_flags` output."""
    session_count = count_distinct("session_id")
    sessions_by_step = {step: _weighted_sum(f"has_{step}") for step in FUNNEL_STEPS}
    return (
        _join_player_segments(flags, players, segment)
        .groupBy(
            "platform", *segment, date_of("session_start_at").alias("session_date")
        )
        .agg(
            session_count.alias("total_sessions"),
            *(
                sessions_by_step[step].alias(f"sessions_with_{step}")
                for step in FUNNEL_STEPS
            ),
            *(
                rounded_percent(sessions_by_step[step], session_count).alias(
                    f"{step}_rate_pct"
                )
                for step in FUNNEL_STEPS[:-1]
            ),
            *(
                _weighted_mean(f"{name}_count").alias(f"avg_{name}")
                for name in _COUNTED_STEPS
            ),
            _weighted_mean("session_duration_minutes").alias(
                "avg_session_duration_minutes"
            ),
        )
    )


def _join_player_segments(
    df: DataFrame, players: DataFrame, segment: Sequence[str]
) -> DataFrame:
    """Left join each row to its player's segments. Unmatched rows get a null segment.

    A row counts once per player row. Duplicate player rows become a ``weight`` to avoid fan-out.
    """
    segments = players.groupBy("player_id", *segment).agg(count("*").alias("weight"))
    return lookup(df, segments, ["player_id"]).fillna(1, ["weight"])


def _weighted_sum(column: str) -> Column:
    return F.sum(col(column) * col("weight"))


def _weighted_mean(column: str) -> Column:
    return rounded_ratio(
        _weighted_sum(column), sum_if(col(column).isNotNull(), "weight")
    )
