"""Player engagement metrics. A player is active on any date on which they start a session.

Sessions are first reduced to distinct days or weeks per player, so every window partition in this
module is bounded by the date range, regardless of how many sessions an account has.
"""

from datetime import date, timedelta
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    grouping,
    lag,
    lead,
    least,
    lit,
    min_by,
    nullifzero,
    row_number,
    sequence,
    stddev_samp,
    struct,
    when,
)

from playmart.functions.clock import date_of, days_between, week_of
from playmart.functions.ratios import ratio, sum_if
from playmart.models.daily import SEGMENT
from playmart.models.subsets import active_days, filter_started_sessions
from playmart.operators.joins import lookup, union_all
from playmart.operators.rows import explode_variants

WEEK_DAYS = 7
MONTH_DAYS = 30

_CUBE_DIMENSION_CODES = {
    "platform": "p",
    "country_code": "c",
    "difficulty_selected": "d",
}
_CUBE_DISTINCT_COUNTS = {"active_players": "player_id", "sessions": "session_id"}


def count_rolling_active_players(sessions: DataFrame) -> DataFrame:
    """Compute exact DAU, trailing 7-day WAU and trailing 30-day MAU for each date with activity.

    On any date a player is counted once, via their most recent active day. Each active day covers
    the dates until the next one, so plain sums replace distinct counts over 30 copies of the data.
    """
    next_day = lead("session_date").over(
        Window.partitionBy("player_id").orderBy("session_date")
    )
    days_covered = least(datediff(next_day, "session_date"), lit(MONTH_DAYS))
    age = col("age")
    return (
        active_days(sessions)
        .withColumn("stands_for", days_covered)
        .groupBy("session_date", "stands_for")
        .agg(count("*").alias("players"))
        .withColumn("age", explode(sequence(lit(0), col("stands_for") - 1)))
        .groupBy(date_add("session_date", age).alias("activity_date"))
        .agg(
            sum_if(age == 0, "players").alias("dau"),
            sum_if(age < WEEK_DAYS, "players").alias("wau"),
            F.sum("players").alias("mau"),
        )
        .filter(col("dau") > 0)
        .withColumn("stickiness", ratio("dau", "mau"))
    )


def build_weekly_cube(players: DataFrame, sessions: DataFrame) -> DataFrame:
    """Build a weekly cube of distinct players and sessions by platform, country and difficulty.

    ``level`` holds the initials of the grouped dimensions, which distinguishes a null value from a
    rolled-up dimension.

    Ids that occur in only one finest-grain cell per week are additive and can be pre-aggregated.
    Only the few ids that span cells are expanded into all eight grouping sets for a distinct count.
    """
    weekly_sessions = filter_started_sessions(sessions).withColumn(
        "week_start", week_of("session_start_at")
    )
    ids = explode_variants(
        {"kind": name, "id": col(column)}
        for name, column in _CUBE_DISTINCT_COUNTS.items()
    )
    cells_per_id = count("*").over(Window.partitionBy("id", "kind", "week_start"))
    cell_keys = ["week_start", *_CUBE_DIMENSION_CODES]
    cell_counts = (
        lookup(
            weekly_sessions,
            players.select("player_id", *SEGMENT).distinct(),
            ["player_id"],
        )
        .select(*cell_keys, ids)
        .dropna(subset="id")
        .distinct()
        .withColumn("spanning_id", when(cells_per_id > 1, col("id")))
        .groupBy(*cell_keys, "kind", "spanning_id")
        .count()
    )

    def count_distinct_ids(kind: str) -> Column:
        matches_kind = col("kind") == kind
        spanning_id = col("spanning_id")
        single_cell_count = sum_if(matches_kind & spanning_id.isNull(), "count")
        return (
            single_cell_count + count_distinct(when(matches_kind, spanning_id))
        ).alias(kind)

    grouping_sets = [
        ["week_start", *subset]
        for size in range(len(_CUBE_DIMENSION_CODES) + 1)
        for subset in combinations(_CUBE_DIMENSION_CODES, size)
    ]
    codes = (
        when(grouping(name) == 0, code) for name, code in _CUBE_DIMENSION_CODES.items()
    )
    level_code = concat_ws("", *codes)
    level = when(level_code == "", "all").otherwise(level_code)
    return (
        cell_counts.groupingSets(grouping_sets, *cell_keys)
        .agg(level.alias("level"), *map(count_distinct_ids, _CUBE_DISTINCT_COUNTS))
        .select("week_start", "level", *_CUBE_DIMENSION_CODES, *_CUBE_DISTINCT_COUNTS)
    )


def compute_growth_accounting(sessions: DataFrame) -> DataFrame:
    """Count new, retained and returning players per week, and those lapsed since the prior week."""
    week = col("week")
    player_window = Window.partitionBy("player_id").orderBy(week)
    prev_active = lag(week).over(player_window)
    next_active = lead(week).over(player_window)
    active_status = (
        when(prev_active.isNull(), "new")
        .when(prev_active == date_sub(week, WEEK_DAYS), "retained")
        .otherwise("returning")
    )
    next_week = date_add(week, WEEK_DAYS)
    lapsed_status = when(~next_active.eqNullSafe(next_week), "lapsed")
    weekly_statuses = explode_variants(
        [
            {"week_start": week, "move": col("arrival")},
            {"week_start": next_week, "move": col("departure")},
        ]
    )
    status = col("move")
    return (
        filter_started_sessions(sessions)
        .select("player_id", week_of("session_start_at").alias("week"))
        .distinct()
        .withColumns({"arrival": active_status, "departure": lapsed_status})
        .select(weekly_statuses)
        .filter(status.isNotNull())
        .groupBy("week_start")
        .agg(
            count_if(status != "lapsed").alias("active_players"),
            *(
                count_if(status == label).alias(f"{label}_players")
                for label in ("new", "retained", "returning", "lapsed")
            ),
        )
    )


def streaks(sessions: DataFrame, last_day: date) -> DataFrame:
    """Summarize each player's daily activity streaks and longest break through ``last_day``."""
    day = col("session_date")
    player_window = Window.partitionBy("player_id").orderBy(day)
    player_days = active_days(sessions).filter(day <= lit(last_day))
    # Gaps and islands: date minus row number is constant within a streak, so it serves as its key.
    player_streaks = (
        player_days.withColumn("run", date_sub(day, row_number().over(player_window)))
        .withColumn("pause", days_between(lag(day).over(player_window), day) - 1)
        .groupBy("player_id", "run")
        .agg(
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
            count("*").alias("days"),
            F.max("pause").alias("pause"),
        )
    )
    longest_then_earliest = struct(-col("days"), "first_day")
    return player_streaks.groupBy("player_id").agg(
        count("*").alias("streaks"),
        F.max("days").alias("longest_streak_days"),
        min_by("first_day", longest_then_earliest).alias("longest_streak_start"),
        sum_if(col("last_day") == lit(last_day), "days").alias("current_streak_days"),
        nullifzero(F.max("pause")).alias("longest_break_days"),
    )


def count_active_players_by_platform(sessions: DataFrame) -> DataFrame:
    """Count ``active_players`` per ``platform`` and ``activity_date``, omitting inactive dates."""
    return (
        filter_started_sessions(sessions)
        .groupBy("platform", date_of("session_start_at").alias("activity_date"))
        .agg(count_distinct("player_id").alias("active_players"))
    )


def detect_activity_anomalies(
    sessions: DataFrame,
    first_day: date,
    last_day: date,
    baseline_days: int = 14,
    z_threshold: int = 3,
) -> DataFrame:
    """Flag days when a platform's DAU is over ``z_threshold`` standard deviations from baseline.

    The baseline is the mean of the preceding ``baseline_days`` days. Days without activity count as
    0 in both the output and the baseline.
    """
    counts = count_active_players_by_platform(sessions)
    day = col("activity_date")
    players = col("active_players")
    date_spine = sequence(lit(first_day - timedelta(baseline_days)), lit(last_day))
    zero_counts = (
        counts.select("platform")
        .distinct()
        .withColumns({"activity_date": explode(date_spine), "active_players": lit(0)})
    )
    baseline_window = (
        Window.partitionBy("platform").orderBy(day).rowsBetween(-baseline_days, -1)
    )
    # Square both sides of |x - mean| > z_threshold * stddev and scale them to integers, so rounding
    # errors cannot affect a day that is exactly on the threshold.
    dau = players.cast("decimal(12, 0)")
    total = F.sum(dau).over(baseline_window)
    sum_squares = F.sum(dau * dau).over(baseline_window)
    scaled_dev = baseline_days * dau - total
    scaled_var = baseline_days * sum_squares - total * total
    is_anomaly = scaled_dev * scaled_dev * (baseline_days - 1) > scaled_var * (
        z_threshold**2 * baseline_days
    )
    return (
        union_all([counts, zero_counts])
        .groupBy("platform", day)
        .agg(F.sum(players).alias("active_players"))
        .withColumn("baseline_mean", avg(players).over(baseline_window))
        .withColumn("baseline_stddev", stddev_samp(players).over(baseline_window))
        .withColumn("is_anomaly", is_anomaly)
        .filter(day.between(first_day, last_day))
    )
