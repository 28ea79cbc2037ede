"""Cohort retention.

A cohort groups players by first-seen date and ``segment`` (country and difficulty by default).
A player with conflicting rows belongs to every cohort those rows map to.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, lit

from playmart.functions.clock import date_of, days_between
from playmart.functions.ratios import rounded_percent
from playmart.models.daily import SEGMENT
from playmart.models.subsets import active_days, filter_dated_players
from playmart.operators.joins import union_all


def cohort_activity(
    players: DataFrame, sessions: DataFrame, segment: Sequence[str] = SEGMENT
) -> DataFrame:
    """Return each player's active dates on or after the cohort date, with ``days_since_cohort``."""
    return (
        _assign_cohorts(players, segment)
        .join(active_days(sessions), "player_id")
        .withColumn("days_since_cohort", days_between("cohort_date", "session_date"))
        .filter(col("days_since_cohort") >= 0)
    )


def cohort_daily_counts(
    players: DataFrame, sessions: DataFrame, segment: Sequence[str] = SEGMENT
) -> DataFrame:
    """Count ``active_players`` per cohort and day, omitting days with no activity."""
    return (
        cohort_activity(players, sessions, segment)
        .groupBy("cohort_date", *segment, "days_since_cohort")
        .agg(count("*").alias("active_players"))
    )


def retention_from_first_active_day(
    daily_counts: DataFrame, segment: Sequence[str] = SEGMENT
) -> DataFrame:
    """Compute retention from :func:`cohort_daily_counts`, relative to the first active day.

    ``cohort_size`` is the active player count on that day, not the total membership; see
    :func:`retention_of_whole_cohort` for that. Days with a rounded rate >= 100% are excluded.
    """
    # Each window partition has one row per calendar day.
    cohort_window = Window.partitionBy("cohort_date", *segment).orderBy(
        "days_since_cohort"
    )
    with_cohort_size = daily_counts.withColumn(
        "cohort_size", first("active_players").over(cohort_window)
    )
    return _with_retention_rate(with_cohort_size).filter(
        col("retention_rate_pct") < 100
    )


def retention_of_whole_cohort(
    players: DataFrame, sessions: DataFrame, segment: Sequence[str] = SEGMENT
) -> DataFrame:
    """Compute retention relative to total cohort size, for day 0 and each day with activity."""
    cohort_keys = ["cohort_date", *segment]
    day_zero = (
        _assign_cohorts(players, segment)
        .groupBy(*cohort_keys)
        .agg(count("*").alias("cohort_size"))
        .withColumns({"days_since_cohort": lit(0), "active_players": lit(0)})
    )
    with_cohort_size = (
        union_all([cohort_daily_counts(players, sessions, segment), day_zero])
        .groupBy(*cohort_keys, "days_since_cohort")
        .agg(
            F.sum("active_players").alias("active_players"),
            F.max("cohort_size").alias("size"),
        )
        .withColumn("cohort_size", F.max("size").over(Window.partitionBy(*cohort_keys)))
    )
    return _with_retention_rate(with_cohort_size.drop("size"))


def _assign_cohorts(players: DataFrame, segment: Sequence[str]) -> DataFrame:
    cohort_date = date_of("first_seen_at").alias("cohort_date")
    return (
        filter_dated_players(players)
        .select("player_id", cohort_date, *segment)
        .distinct()
    )


def _with_retention_rate(daily_counts: DataFrame) -> DataFrame:
    return daily_counts.withColumn(
        "retention_rate_pct", rounded_percent("active_players", "cohort_size")
    )
