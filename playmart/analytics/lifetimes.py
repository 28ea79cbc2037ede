"""Player retention and survival analysis, accounting for right-censoring."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    lit,
    product,
)

from playmart.functions.clock import date_of, days_between, week_of
from playmart.functions.ratios import ratio
from playmart.models.subsets import (
    active_days,
    first_seen_dates,
    filter_started_sessions,
    with_difficulty,
)
from playmart.operators.rows import explode_variants


def compute_retention_milestones(
    players: DataFrame,
    sessions: DataFrame,
    last_day: date,
    milestones: Sequence[int] = (1, 7, 30),
) -> DataFrame:
    """Compute classic (on day N) and rolling (on or after day N) retention per weekly cohort.

    A player is eligible for a milestone only if it falls on or before ``last_day``.
    """
    player_days = active_days(sessions).filter(col("session_date") <= lit(last_day))
    age = datediff("session_date", "first_seen_date")
    player_activity = (
        first_seen_dates(players)
        .join(player_days, "player_id", "left")
        .groupBy("player_id", "first_seen_date")
        .agg(
            F.max(age).alias("last_age"),
            *(bool_or(age == n).alias(f"on_{n}") for n in milestones),
        )
    )
    retention_flags = explode_variants(
        {"day_n": n, "on_day": col(f"on_{n}"), "on_or_after": col("last_age") >= n}
        for n in milestones
    )
    return (
        player_activity.select("first_seen_date", retention_flags)
        .filter(date_add("first_seen_date", "day_n") <= lit(last_day))
        .groupBy(week_of("first_seen_date").alias("cohort_week"), "day_n")
        .agg(
            count("*").alias("eligible_players"),
            count_if("on_day").alias("returned_on_day"),
            count_if("on_or_after").alias("returned_on_or_after"),
        )
        .withColumn("classic_rate", ratio("returned_on_day", "eligible_players"))
        .withColumn("rolling_rate", ratio("returned_on_or_after", "eligible_players"))
    )


def compute_survival_curves(
    players: DataFrame,
    sessions: DataFrame,
    first_day: date,
    last_day: date,
    idle_days: int = 14,
) -> DataFrame:
    """Compute a Kaplan-Meier curve per difficulty for the days from first to last activity.

    A player has churned if they were inactive for the last ``idle_days`` of the period; otherwise
    their lifetime is right-censored.
    """
    day = date_of("session_start_at")
    lifetimes = (
        filter_started_sessions(sessions)
        .filter(day.between(first_day, last_day))
        .groupBy("player_id")
        .agg(
            days_between(F.min(day), F.max(day)).alias("lifetime_days"),
            (F.max(day) <= lit(last_day - timedelta(idle_days))).alias("gone"),
        )
    )
    # Each window partition has one row per distinct lifetime, so the period length bounds its size.
    window = Window.partitionBy("difficulty_selected")
    daily_survival = 1 - ratio("churned", "at_risk")
    return (
        with_difficulty(lifetimes, players)
        .groupBy("difficulty_selected", "lifetime_days")
        .agg(
            F.sum(count("*"))
            .over(window.orderBy(desc("lifetime_days")))
            .alias("at_risk"),
            count_if("gone").alias("churned"),
            count_if(~col("gone")).alias("censored"),
        )
        .withColumn(
            "survival", product(daily_survival).over(window.orderBy("lifetime_days"))
        )
    )
