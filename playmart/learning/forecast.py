"""Cohort-based forecasting of daily active players.

A day's active players are its new players plus a share of each earlier cohort, which depends on
cohort age and whether the day falls on a weekend. Unlike a trend fitted to the totals, this captures
the decay that follows a launch or campaign spike.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    datediff,
    explode,
    expr,
    least,
    lit,
    percentile,
    sequence,
    zeroifnull,
)

from playmart.analytics.engagement import count_active_players_by_platform
from playmart.functions.clock import date_of
from playmart.learning.regression import Regression
from playmart.models.subsets import filter_started_sessions
from playmart.operators.joins import union_all
from playmart.operators.rows import create_literal_df
from playmart.storage.scratch import materialize

# Training uses all earlier days, with weights that decay exponentially at this half-life.
HALF_LIFE_DAYS = 5

_IS_WEEKEND = "weekday(activity_date) >= 5"
# Cohort ages, in days, at which the retention curve may change slope.
_AGE_KNOTS = (3, 14, 90, 365)
_RETURN_RATE_MODEL = Regression(
    "binomial",
    features=(*(f"ln(least(age, {knot}))" for knot in _AGE_KNOTS), _IS_WEEKEND),
    label="coalesce(players, 0) / cohort_size",
    weight="cohort_size * recency",
)
_PLATFORM_DAY_KEYS = ["platform", "activity_date"]


def forecast_actives(
    sessions: DataFrame,
    platforms: Sequence[str],
    start_date: date,
    horizon_days: int = 7,
) -> DataFrame:
    """Predict ``forecast_players`` per platform and day, using only sessions before ``start_date``.

    ``actual_players`` holds the count observed so far for each forecast date.
    """
    spark = sessions.sparkSession
    forecast_dates = [start_date + timedelta(offset) for offset in range(horizon_days)]
    sessions = sessions.filter(col("platform").isin(*platforms))

    activity = materialize(_count_activity_by_cohort(sessions, start_date))
    new_players = activity.filter("activity_date = cohort_date")
    cohorts = new_players.selectExpr(
        "platform", "cohort_date", "players AS cohort_size"
    )
    train_start = least(F.min("cohort_date"), lit(start_date - timedelta(weeks=1)))
    train_range = [cohorts.agg(train_start).first()[0], start_date - timedelta(1)]
    recency_weight = F.pow(
        0.5, datediff(lit(train_range[-1]), "activity_date") / HALF_LIFE_DAYS
    )
    train_df = _expand_cohort_dates(cohorts, train_range).join(
        activity, [*_PLATFORM_DAY_KEYS, "cohort_date"], "left"
    )
    model = _RETURN_RATE_MODEL.fit(train_df.withColumn("recency", recency_weight))

    # Use a weighted median so that one-off campaign spikes are not projected forward.
    weighted_median = percentile(zeroifnull("players"), 0.5, ceil(recency_weight * 1e9))
    median_cohort_sizes = (
        _build_calendar(spark, platforms, train_range)
        .join(new_players, _PLATFORM_DAY_KEYS, "left")
        .groupBy("platform", "weekend")
        .agg(weighted_median.alias("cohort_size"))
    )
    expected_new = _build_calendar(spark, platforms, forecast_dates).join(
        median_cohort_sizes, ["platform", "weekend"]
    )
    new_cohorts = expected_new.selectExpr(
        "platform", "activity_date AS cohort_date", "cohort_size"
    )
    all_cohorts = cohorts.unionByName(new_cohorts)
    expected_returning = _RETURN_RATE_MODEL.predict(
        model, _expand_cohort_dates(all_cohorts, forecast_dates)
    )
    actuals = count_active_players_by_platform(sessions).filter(
        col("activity_date").isin(forecast_dates)
    )
    return (
        union_all(
            [
                expected_new.withColumn("prediction", lit(1.0)),
                expected_returning,
                actuals,
            ]
        )
        .groupBy(*_PLATFORM_DAY_KEYS)
        .agg(
            zeroifnull(F.sum("active_players")).alias("actual_players"),
            F.sum(col("cohort_size") * col("prediction")).alias("forecast_players"),
        )
    )


def _count_activity_by_cohort(sessions: DataFrame, cutoff: date) -> DataFrame:
    """Count active ``players`` by platform, date and cohort (first active date on the platform)."""
    activity_date = col("activity_date")
    return (
        filter_started_sessions(sessions)
        .select(
            "player_id", "platform", date_of("session_start_at").alias("activity_date")
        )
        .filter(activity_date < lit(cutoff))
        .distinct()
        .withColumn(
            "cohort_date",
            F.min(activity_date).over(Window.partitionBy("player_id", "platform")),
        )
        .groupBy(*_PLATFORM_DAY_KEYS, "cohort_date")
        .agg(count("*").alias("players"))
    )


def _build_calendar(
    spark: SparkSession, platforms: Sequence[str], dates: Sequence[date]
) -> DataFrame:
    df = create_literal_df(
        spark, [(platform,) for platform in platforms], "platform string"
    )
    return df.withColumn("activity_date", _explode_date_range(dates)).withColumn(
        "weekend", expr(_IS_WEEKEND)
    )


def _expand_cohort_dates(cohorts: DataFrame, dates: Sequence[date]) -> DataFrame:
    expanded = cohorts.withColumn("activity_date", _explode_date_range(dates))
    return expanded.withColumn("age", datediff("activity_date", "cohort_date")).filter(
        "age > 0"
    )


def _explode_date_range(dates: Sequence[date]) -> Column:
    """Generate one row per date from ``dates[0]`` to ``dates[-1]``, inclusive."""
    return explode(sequence(lit(dates[0]), lit(dates[-1])))
