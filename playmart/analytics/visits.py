"""Sessionize each player's events into visits based on inactivity gaps."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, row_number

from playmart.functions.clock import HOUR, MINUTE, time_bucket
from playmart.models.subsets import (
    distinct_events,
    placed_events,
    filter_valid_sessions,
)
from playmart.operators.joins import union_all
from playmart.operators.running import RunningAggregate, with_running_aggregates
from playmart.operators.span_sets import SpanSet
from playmart.storage.scratch import materialize

VISIT_GAP_SECONDS = 30 * MINUTE

_VISITS = SpanSet(["player_id"], "started_at", "ended_at")


def build_visit_fragments(
    events: DataFrame,
    count_exprs: Mapping[str, Column],
    gap_seconds: int = VISIT_GAP_SECONDS,
) -> DataFrame:
    """Pre-aggregate events per player into time buckets of ``gap_seconds``.

    Events in one bucket always belong to the same visit. This simple aggregation reduces even the
    busiest account to a few dozen rows per day.
    """
    return (
        events.groupBy("player_id", time_bucket("event_at", gap_seconds).alias("slot"))
        .agg(
            F.min("event_at").alias("started_at"),
            F.max("event_at").alias("ended_at"),
            *(expr.alias(name) for name, expr in count_exprs.items()),
        )
        .drop("slot")
    )


def merge_visit_fragments(
    fragments: DataFrame,
    count_columns: Sequence[str],
    gap_seconds: int = VISIT_GAP_SECONDS,
) -> DataFrame:
    """Merge fragments or existing visits that are at most ``gap_seconds`` apart."""
    return _VISITS.chain(fragments, count_columns, gap_seconds)


def reconcile_visits_with_sessions(
    sessions: DataFrame, events: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Number each player's visits and flag those that overlap a valid session as ``recorded``."""
    deduplicated_events = distinct_events(placed_events(events))
    fragments = build_visit_fragments(
        deduplicated_events, {"events": count("*")}, gap_seconds
    )
    player_window = Window.partitionBy("player_id").orderBy("started_at")
    visits = materialize(
        merge_visit_fragments(fragments, ["events"], gap_seconds).withColumn(
            "visit_no", row_number().over(player_window).cast("bigint")
        )
    )

    # A visit overlaps a session if and only if, among the sessions started by the visit's end,
    # the latest session end is at or after the visit's start.
    session_starts = (
        filter_valid_sessions(sessions)
        .groupBy("player_id", col("session_start_at").alias("at"))
        .agg(F.max("session_end_at").alias("session_end_at"))
    )
    is_visit = col("visit_no").isNotNull()
    timeline = with_running_aggregates(
        union_all([visits.withColumn("at", col("ended_at")), session_starts]),
        ["player_id"],
        order=["at", is_visit],
        chunk=time_bucket("at", HOUR),
        reach=RunningAggregate(F.max, "session_end_at"),
    )
    is_recorded = coalesce(col("reach") >= col("started_at"), lit(False))
    return timeline.filter(is_visit).select(
        "player_id",
        "visit_no",
        "started_at",
        "ended_at",
        "events",
        is_recorded.alias("recorded"),
    )
