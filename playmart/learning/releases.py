"""Estimation of each game version's effect on retention.

Raw retention rates are confounded: versions are released sequentially, and engaged players update
first. During a rollout, however, similar players are on different versions on the same day. The
effect is the Mantel-Haenszel risk difference across these strata of similar players.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    greatest,
    isnotnull,
    isnull,
    lit,
    sqrt,
    struct,
    unix_date,
)

from playmart.functions.clock import date_of
from playmart.functions.ratios import ratio
from playmart.models.subsets import active_days, placed_events
from playmart.operators.joins import lookup, union_all
from playmart.storage.scratch import materialize

HORIZON_DAYS = 7
# Inclusive lower bounds of each band after the first: days since first seen, and recent active days.
TENURE_BANDS = (1, 7, 28)
ACTIVITY_BANDS = (1, 2, 4)

_STRATUM_KEYS = ["day", "platform", "country_code", "tenure_band", "activity_band"]
_Z_95 = 1.96


def estimate_retention_effects(
    players: DataFrame, sessions: DataFrame, events: DataFrame, last_day: date
) -> DataFrame:
    """Return each version's raw 7-day ``retention_rate`` and ``effect`` versus concurrent versions.

    The effect is a rate difference, and is null for a version that never overlapped with another.
    Its standard error and 95% confidence interval are clustered by player, since the same player
    can appear on many days.
    """
    exposures = materialize(build_exposures(players, sessions, events, last_day))
    raw_rates = exposures.groupBy("game_version").agg(
        count("*").alias("player_days"), avg("retained").alias("retention_rate")
    )
    margin = _Z_95 * col("standard_error")
    return (
        raw_rates.join(_estimate_effects(exposures), "game_version", "left")
        .fillna(0, ["compared_player_days"])
        .withColumn("effect_low", col("effect") - margin)
        .withColumn("effect_high", col("effect") + margin)
    )


def build_exposures(
    players: DataFrame, sessions: DataFrame, events: DataFrame, last_day: date
) -> DataFrame:
    """Return the first version played, stratum keys and 7-day retention flag per player and day.

    Days whose retention window extends past ``last_day`` are excluded.
    """
    day = col("day")
    version_sort_key = struct(
        "since", "game_version", isnull("platform").alias("unknown"), "platform"
    )
    versions_played = (
        placed_events(events)
        .dropna(subset="game_version")
        .groupBy(
            "player_id", date_of("event_at").alias("day"), "game_version", "platform"
        )
        .agg(F.min("event_at").alias("since"))
        .select("player_id", day, version_sort_key.alias("opening"))
    )
    activity = active_days(sessions).selectExpr(
        "player_id", "session_date AS day", "1 AS active"
    )
    # Each window partition has at most one row per calendar day.
    player_window = Window.partitionBy("player_id").orderBy(unix_date(day))
    active_days_before = count("active").over(
        player_window.rangeBetween(-HORIZON_DAYS, -1)
    )
    active_days_after = count("active").over(
        player_window.rangeBetween(1, HORIZON_DAYS)
    )
    player_attributes = players.groupBy("player_id").agg(
        F.min("first_seen_at").alias("first_seen_at"),
        F.min("country_code").alias("country_code"),
    )
    return (
        union_all([versions_played, activity])
        .groupBy("player_id", day)
        .agg(F.min("opening").alias("opening"), F.max("active").alias("active"))
        .withColumn("activity_band", _bucketize(active_days_before, ACTIVITY_BANDS))
        .withColumn("retained", (active_days_after > 0).cast("int"))
        .filter(isnotnull("opening") & (day <= lit(last_day - timedelta(HORIZON_DAYS))))
        .transform(lookup, player_attributes, ["player_id"])
        .withColumn(
            "tenure_band", _bucketize(datediff(day, "first_seen_at"), TENURE_BANDS)
        )
        .select("*", "opening.*")
        .select("player_id", *_STRATUM_KEYS, "game_version", "retained")
    )


def _bucketize(value: Column, bounds: tuple[int, ...]) -> Column:
    return sum((value >= bound).cast("int") for bound in bounds)


def _estimate_effects(exposures: DataFrame) -> DataFrame:
    """Regress retention on each version's treatment indicator, with both demeaned within strata."""
    stratum_window = Window.partitionBy(*_STRATUM_KEYS)
    stratum_size = F.sum(count("*")).over(stratum_window)
    mixed_strata = (
        exposures.groupBy(*_STRATUM_KEYS, col("game_version").alias("contender"))
        .agg(
            ratio(count("*"), stratum_size).alias("share"),
            ratio(F.sum(F.sum("retained")).over(stratum_window), stratum_size).alias(
                "peer_rate"
            ),
        )
        .filter(col("share") < 1)
    )
    is_treated = col("game_version") == col("contender")
    demeaned_treatment = is_treated.cast("int") - col("share")
    demeaned_outcome = col("retained") - col("peer_rate")
    player_totals = (
        lookup(exposures, mixed_strata, _STRATUM_KEYS, "inner", nulls_match=True)
        .groupBy("contender", "player_id")
        .agg(
            count_if(is_treated).alias("days"),
            F.sum(demeaned_treatment * demeaned_outcome).alias("gain"),
            F.sum(demeaned_treatment * demeaned_treatment).alias("weight"),
        )
    )
    sum_xy, sum_xx = col("gain"), col("weight")
    effect = F.sum(sum_xy) / F.sum(sum_xx)
    variance_numerator = (
        F.sum(sum_xy**2)
        - 2 * effect * F.sum(sum_xy * sum_xx)
        + effect**2 * F.sum(sum_xx**2)
    )
    return player_totals.groupBy(col("contender").alias("game_version")).agg(
        F.sum("days").alias("compared_player_days"),
        effect.alias("effect"),
        (sqrt(greatest(variance_numerator, lit(0))) / F.sum(sum_xx)).alias(
            "standard_error"
        ),
    )
