"""Playtime metrics over valid sessions, with overlapping time counted once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lead, lit, min_by, struct, when

from playmart.functions.clock import HOUR, MINUTE, date_of, seconds_between, time_bucket
from playmart.functions.ratios import sum_if
from playmart.models.subsets import usable_sessions
from playmart.operators.rows import explode_variants
from playmart.operators.running import RunningAggregate, with_running_aggregates
from playmart.operators.span_sets import SpanSet

PLAYER_SESSIONS = SpanSet(["player_id"], "session_start_at", "session_end_at", HOUR)
_PLATFORM_SESSIONS = SpanSet(
    ["player_id", "platform"], "session_start_at", "session_end_at", HOUR
)


def merge_session_intervals(sessions: DataFrame) -> DataFrame:
    """Merge each player's overlapping or adjacent sessions into disjoint intervals.

    ``summed_seconds`` exceeds ``span_seconds`` by the time double-counted in overlaps.
    """
    duration = seconds_between("session_start_at", "session_end_at")
    intervals = usable_sessions(sessions).withColumns(
        {"sessions": lit(1), "summed": duration}
    )
    return PLAYER_SESSIONS.merge(intervals, sums=["sessions", "summed"]).select(
        "player_id",
        col("session_start_at").alias("span_start_at"),
        col("session_end_at").alias("span_end_at"),
        "sessions",
        duration.cast("double").alias("span_seconds"),
        col("summed").cast("double").alias("summed_seconds"),
    )


def compute_daily_playtime(sessions: DataFrame) -> DataFrame:
    """Compute seconds played per player and calendar day, splitting sessions at midnight."""
    starts_in_bucket = col("session_start_at") >= col("cell_start")
    return (
        PLAYER_SESSIONS.new_time(usable_sessions(sessions))
        .groupBy("player_id", date_of("cell_start").alias("play_date"))
        .agg(
            F.sum(seconds_between("new_from", "new_until"))
            .cast("double")
            .alias("play_seconds"),
            count_if(starts_in_bucket).alias("sessions_started"),
        )
        .filter(col("play_seconds") > 0)
    )


def compute_peak_concurrency(sessions: DataFrame) -> DataFrame:
    """Compute peak concurrent players, peak time and distinct players per platform and hour.

    Sessions are half-open intervals: the start is inclusive and the end is exclusive.
    """
    group_keys = ["platform", "hour_start"]
    deltas = explode_variants(
        [
            {"at": col("new_from"), "change": 1, "newcomer": col("first_in_cell")},
            {"at": col("new_until"), "change": -1, "newcomer": False},
        ]
    )
    nonempty_sessions = usable_sessions(sessions).filter(
        "session_start_at < session_end_at"
    )
    net_deltas = (
        _PLATFORM_SESSIONS.new_time(nonempty_sessions)
        .filter("new_from < new_until")
        .select("platform", col("cell_start").alias("hour_start"), deltas)
        .groupBy(*group_keys, "at")
        .agg(F.sum("change").alias("change"), count_if("newcomer").alias("newcomers"))
    )
    concurrency = with_running_aggregates(
        net_deltas,
        group_keys,
        ["at"],
        time_bucket("at", MINUTE),
        online=RunningAggregate(F.sum, "change"),
    )
    return concurrency.groupBy(*group_keys).agg(
        F.max("online").alias("peak_players"),
        min_by("at", struct(-col("online"), "at")).alias("peak_at"),
        F.sum("newcomers").alias("players"),
    )


def detect_shared_accounts(sessions: DataFrame, platforms: Sequence[str]) -> DataFrame:
    """Find players online on multiple ``platforms`` at once, which suggests account sharing.

    ``shared_seconds`` is the concurrent time; ``play_seconds`` is their time on any given platform.
    """
    deltas = explode_variants(
        [{"at": col("new_from"), "change": 1}, {"at": col("new_until"), "change": -1}]
    )
    player_hour_window = Window.partitionBy("player_id", "cell_start").orderBy("at")
    intervals = (
        _PLATFORM_SESSIONS.new_time(usable_sessions(sessions))
        .filter(col("platform").isin(*platforms) & (col("new_from") < col("new_until")))
        .select("player_id", "cell_start", deltas)
        .withColumn("until", lead("at").over(player_hour_window))
        .withColumn("platforms", F.sum("change").over(player_hour_window))
        .filter("platforms > 0 AND at < until")
    )
    seconds = seconds_between("at", "until")
    is_shared = col("platforms") > 1
    totals = intervals.groupBy("player_id").agg(
        F.sum(seconds).cast("double").alias("play_seconds"),
        sum_if(is_shared, seconds).cast("double").alias("shared_seconds"),
        F.min(when(is_shared, col("at"))).alias("first_shared_at"),
        F.max(when(is_shared, col("until"))).alias("last_shared_at"),
    )
    return totals.filter("shared_seconds > 0")
