"""Player journey analysis: ordered funnels, event transitions and exit paths."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_sort,
    col,
    collect_list,
    count_distinct,
    count_if,
    desc,
    get,
    lit,
    struct,
)

from playmart.analytics.playtime import PLAYER_SESSIONS
from playmart.analytics.visits import VISIT_GAP_SECONDS
from playmart.functions.clock import date_of, seconds_between
from playmart.functions.ratios import ratio
from playmart.models.daily import FUNNEL_STEPS
from playmart.models.subsets import (
    distinct_events,
    has_event_name,
    placed_events,
    usable_sessions,
)
from playmart.operators.rows import explode_variants, top_k_per_group
from playmart.operators.running import find_consecutive_within_gap


def build_ordered_funnel(
    sessions: DataFrame, events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS
) -> DataFrame:
    """Count valid sessions that reach each funnel step in order, per start date and platform.

    ``conversion`` and ``avg_seconds`` are relative to the previous step, or to the session start
    for the first step.
    """
    step_number = array_position(lit(list(steps)), col("event_name"))
    step_events = (
        placed_events(events)
        .filter(has_event_name(*steps))
        .withColumn("step", step_number)
    )
    progress = PLAYER_SESSIONS.follow_steps(
        usable_sessions(sessions), step_events, "event_at", "step", len(steps)
    )
    times = [
        col("session_start_at"),
        *(get("reached_at", i) for i in range(len(steps))),
    ]
    step_rows = explode_variants(
        {
            "step_no": index + 1,
            "step_name": step,
            "left": times[index],
            "arrived": times[index + 1],
        }
        for index, step in enumerate(steps)
    )
    reached_count = F.count("arrived")
    return (
        progress.select(
            date_of("session_start_at").alias("session_date"), "platform", step_rows
        )
        .groupBy("session_date", "platform", "step_no", "step_name")
        .agg(
            reached_count.alias("sessions"),
            ratio(reached_count, F.count("left")).alias("conversion"),
            ratio(F.sum(seconds_between("left", "arrived")), reached_count).alias(
                "avg_seconds"
            ),
        )
    )


def transitions(
    events: DataFrame, max_gap_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Compute transition counts and average gaps between a player's consecutive events, by name.

    Events with the same timestamp are ordered by id (nulls last), then by name.
    """
    deduplicated = distinct_events(
        placed_events(events).filter("event_name IS NOT NULL")
    )
    tiebreakers = ["event_id", "event_name"]
    player_events = deduplicated.select("player_id", "event_at", *tiebreakers)
    consecutive = find_consecutive_within_gap(
        player_events, ["player_id"], "event_at", tiebreakers, max_gap_seconds
    )
    pairs = consecutive.select(
        "player_id",
        col("previous_event_name").alias("from_name"),
        col("event_name").alias("to_name"),
        seconds_between("previous_event_at", "event_at").alias("gap"),
    )
    count = F.count("*")
    return pairs.groupBy("from_name", "to_name").agg(
        count.alias("transitions"),
        count_distinct("player_id").alias("players"),
        ratio(count, F.sum(count).over(Window.partitionBy("from_name"))).alias("share"),
        ratio(F.sum("gap"), count).alias("avg_gap_seconds"),
    )


def compute_exit_paths(
    events: DataFrame, last_day: date, path_length: int = 3, idle_days: int = 14
) -> DataFrame:
    """Group players by their last ``path_length`` events and compute the churn rate of each path.

    A high ``gone_rate`` indicates a drop-off point. ``game_closed`` is excluded because it ends
    nearly every path; events with a null name are also excluded. Events with the same name and
    timestamp count as one step.
    """
    day = date_of("event_at")
    path_events = placed_events(events).filter(
        ~has_event_name("game_closed") & (day <= lit(last_day))
    )
    path_events = path_events.select("player_id", "event_at", "event_name").distinct()
    last_steps = top_k_per_group(
        path_events, ["player_id"], [desc("event_at"), desc("event_name")], path_length
    )
    sorted_steps = array_sort(collect_list(struct("event_at", "event_name")))
    return (
        last_steps.groupBy("player_id")
        .agg(
            array_join(sorted_steps["event_name"], " > ").alias("path"),
            (F.max(day) <= lit(last_day - timedelta(idle_days))).alias("gone"),
        )
        .groupBy("path")
        .agg(F.count("*").alias("players"), count_if("gone").alias("players_gone"))
        .withColumn("gone_rate", ratio("players_gone", "players"))
    )
