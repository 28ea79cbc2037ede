"""Prediction of a new player's playtime in weeks two to four from their first week.

Future playtime is minutes per active day times the number of future active days. The former is
measured; the latter is fitted by least squares on frequency and recency of play. Expressing the
label in days gives a bot that plays around the clock no more weight than a human player.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    count_distinct,
    datediff,
    greatest,
    least,
    lit,
    when,
)

from playmart.functions.clock import DAY, MINUTE, duration, time_bucket
from playmart.functions.ratios import sum_if
from playmart.learning.regression import Regression
from playmart.models.subsets import first_seen_dates, is_valid_session
from playmart.operators.joins import lookup, union_all
from playmart.operators.rows import with_pushdown_barrier

OBSERVED_DAYS = 7
HORIZON_DAYS = 28
# Smoothing prior for players with little activity: each mean includes one extra day of this length.
_TYPICAL_DAY_MINUTES = 45

_FUTURE_DAYS_MODEL = Regression(
    "gaussian",
    features=(
        "early_days",
        "pow(early_days, 2)",
        "pow(early_days, 3)",
        "last_early_day + 1",
    ),
    label="actual_minutes / day_minutes",
)


def newcomers(
    players: DataFrame, sessions: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Build first-week features for players first seen from ``start_date`` through ``end_date``.

    Only ``actual_minutes``, the playtime of their later valid sessions, uses data after that week.
    """
    cohort = first_seen_dates(players).filter(
        col("first_seen_date").between(start_date, end_date)
    )
    tenure_days = datediff("session_start_at", "first_seen_date")
    is_first_week = tenure_days < OBSERVED_DAYS
    barrier_df = with_pushdown_barrier(sessions, "session_start_at", "session_end_at")
    cohort_sessions = lookup(
        barrier_df,
        cohort,
        ["player_id"],
        "inner",
        where=tenure_days.between(0, HORIZON_DAYS - 1),
    )

    start = col("session_start_at")
    end = col("session_end_at")
    first_week_end = col("first_seen_date").cast("timestamp_ntz") + duration(
        OBSERVED_DAYS * DAY
    )
    deduped_sessions = (
        cohort_sessions.filter((start <= end) & (is_first_week | is_valid_session()))
        .withColumn(
            "session_end_at",
            when(is_first_week, least(end, first_week_end)).otherwise(end),
        )
        .drop("session_duration_minutes")
        .distinct()
    )
    minutes = time_bucket(end, MINUTE) - time_bucket(start, MINUTE)
    # Dampen long sessions logarithmically, since the game may have been left running.
    damped_minutes = _TYPICAL_DAY_MINUTES * asinh(minutes / _TYPICAL_DAY_MINUTES)
    minutes_per_day = (col("early_minutes") + _TYPICAL_DAY_MINUTES) / (
        col("early_days") + 1
    )
    return (
        union_all([deduped_sessions, cohort])
        .groupBy("player_id")
        .agg(
            sum_if(is_first_week, damped_minutes).alias("early_minutes"),
            count_distinct(when(is_first_week, tenure_days)).alias("early_days"),
            F.max(when(is_first_week, tenure_days)).alias("last_early_day"),
            sum_if(~is_first_week, minutes).alias("actual_minutes"),
        )
        .withColumn("day_minutes", minutes_per_day)
    )


def train(train_df: DataFrame, model_path: str) -> None:
    """Train on :func:`newcomers` with at least four weeks of history and save to a new directory."""
    _FUTURE_DAYS_MODEL.train(train_df, model_path)


def score(df: DataFrame, model_path: str) -> DataFrame:
    """Return the saved model's ``predicted_minutes`` and actuals to date for :func:`newcomers`."""
    predicted_minutes = greatest("prediction", lit(0)) * col("day_minutes")
    scored = _FUTURE_DAYS_MODEL.score(df, model_path)
    return scored.select(
        "player_id", "actual_minutes", predicted_minutes.alias("predicted_minutes")
    )
