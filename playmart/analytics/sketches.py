"""Approximate metrics from bounded-size sketches, for when exact aggregation is too expensive."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    trunc,
    when,
    xxhash64,
)

from playmart.functions.clock import date_of, week_of
from playmart.models.subsets import placed_events, filter_started_sessions
from playmart.operators.rows import with_pushdown_barrier, explode_variants

# The standard error is 0.8% with 2^14 HyperLogLog registers and 0.4% with 2^16 theta entries.
HLL_LOG_REGISTERS = 14
THETA_LOG_ENTRIES = 16
# Quantiles have a relative rank error of at most 1/10,000.
QUANTILE_ACCURACY = 10_000
# This many counters keeps the error in a player's count below 0.1% of the day's events.
MAX_TRACKED_PLAYERS = 4096

DURATION_QUANTILES = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}


def build_daily_player_sketches(sessions: DataFrame) -> DataFrame:
    """Build a mergeable HLL ``sketch`` of active players per ``session_date`` and ``platform``."""
    return (
        _with_player_hash(sessions)
        .groupBy(date_of("session_start_at").alias("session_date"), "platform")
        .agg(hll_sketch_agg("player_hash", HLL_LOG_REGISTERS).alias("sketch"))
    )


def estimate_active_players(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct players per day, week and month, by platform and across all platforms."""
    day = col("session_date")
    period_starts = {"day": day, "week": week_of(day), "month": trunc(day, "month")}
    groupings = explode_variants(
        {"grain": grain, "period_start": start, "all_platforms": all_platforms}
        for grain, start in period_starts.items()
        for all_platforms in (False, True)
    )
    platform = when(~col("all_platforms"), col("platform")).alias("platform")
    return (
        daily_sketches.select("platform", "sketch", groupings)
        .groupBy("grain", "period_start", "all_platforms", platform)
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_players"))
    )


def build_weekly_player_sketches(sessions: DataFrame) -> DataFrame:
    """Build a theta ``sketch`` of active players per ``week_start``, for set intersections."""
    return (
        _with_player_hash(sessions)
        .groupBy(week_of("session_start_at").alias("week_start"))
        .agg(theta_sketch_agg("player_hash", THETA_LOG_ENTRIES).alias("sketch"))
    )


def estimate_retention(
    weekly_sketches: DataFrame, max_weeks_apart: int = 8
) -> DataFrame:
    """Estimate how many of each week's players are retained in each later week with activity."""
    week_offsets = explode(sequence(lit(1), lit(max_weeks_apart)))
    base_weeks = (
        weekly_sketches.selectExpr("week_start AS base_week", "sketch AS base")
        .withColumn("weeks_apart", week_offsets)
        .withColumn("later_week", date_add("base_week", col("weeks_apart") * 7))
    )
    later_weeks = weekly_sketches.selectExpr(
        "week_start AS later_week", "sketch AS later"
    )
    base_players = theta_sketch_estimate("base")
    retained_players = theta_sketch_estimate(theta_intersection("base", "later"))
    return base_weeks.join(later_weeks, "later_week").select(
        "base_week",
        "later_week",
        "weeks_apart",
        base_players.alias("approx_base_players"),
        least(retained_players, base_players).alias("approx_retained_players"),
    )


def estimate_session_length_quantiles(
    sessions: DataFrame, quantiles: Mapping[str, float] = DURATION_QUANTILES
) -> DataFrame:
    """Estimate quantiles of non-negative session durations per week and platform."""
    minutes = col("session_duration_minutes")
    estimates = percentile_approx(minutes, list(quantiles.values()), QUANTILE_ACCURACY)
    return (
        with_pushdown_barrier(sessions, "session_duration_minutes")
        .filter(minutes >= 0)
        .groupBy(week_of("session_start_at").alias("week_start"), "platform")
        .agg(
            count("*").alias("sessions"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Find players estimated to account for at least ``min_share`` of a day's event rows.

    Each task emits one frequent-items sketch per day, regardless of player cardinality. The default
    threshold includes every player with at least 2% of events and none with less than 1%.
    """
    top_k = int(1 / min_share) + 1
    top_players = call_function(
        "approx_top_k", col("player_id"), lit(top_k), lit(MAX_TRACKED_PLAYERS)
    )
    return (
        placed_events(events)
        .groupBy(date_of("event_at").alias("event_date"))
        .agg(top_players.alias("leaders"), count("*").alias("day_events"))
        .select(
            "event_date",
            inline("leaders").alias("player_id", "approx_events"),
            "day_events",
        )
        .filter(col("approx_events") >= col("day_events") * min_share)
    )


def _with_player_hash(sessions: DataFrame) -> DataFrame:
    # Hash the ID because sketches ignore empty strings, which are valid player IDs.
    return filter_started_sessions(sessions).withColumn(
        "player_hash", xxhash64("player_id")
    )
