"""Session anomaly scoring, used to detect bots and broken clients.

Each feature is a mean over some of a session's observations, such as damage per kill. Its deviation
from the global mean is weighted by the square root of the observation count, so small samples carry
less weight than large ones, and then divided by the standard deviation across all sessions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    count,
    greatest,
    lit,
    log1p,
    signum,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from playmart.functions.clock import MINUTE, date_of, seconds_between
from playmart.functions.payload import EVENT_FIELDS, EVENT_NAMES, Kind
from playmart.functions.ratios import ratio
from playmart.models.attribution import EVENT_SESSION_JOIN
from playmart.models.subsets import distinct_events, has_event_name, placed_events
from playmart.operators.joins import union_all
from playmart.operators.quantiles import with_rank
from playmart.storage.scratch import materialize

# Maps each numeric or boolean payload measure to the name of the event that contains it.
PAYLOAD_FEATURES = {
    field: event_name
    for event_name, fields in EVENT_FIELDS.items()
    for field, kind in fields.items()
    if kind in (Kind.INT, Kind.NUM, Kind.BOOL) and field != "chapter_id"
}

_SESSION = ("session_id", "player_id", "session_start_at", "session_end_at", "platform")


def score_session_anomalies(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Return each distinct session with its ``anomaly_score`` and its rank within its start date.

    The score is the L2 norm of the feature z-scores. ``main_trait`` is the feature with the largest
    absolute z-score, and ``main_trait_z`` is its signed z-score. Missing, negative or extreme
    durations are scored like any other feature. Sessions with a null start time are ranked together.
    """
    profiles = materialize(_build_session_profiles(sessions.distinct(), events))
    z_scores = _compute_z_scores(profiles)
    score = sqrt(sum(col(f"z_{feature}") ** 2 for feature in z_scores))
    top_feature = greatest(*map(_z_score_sort_key, z_scores))
    scored = profiles.withColumns(
        {f"z_{feature}": z for feature, z in z_scores.items()}
    ).select(
        *_SESSION,
        date_of("session_start_at").alias("session_date"),
        "events",
        F.round(score, 4).alias("anomaly_score"),
        top_feature["trait"].alias("main_trait"),
        F.round(top_feature["z"], 4).alias("main_trait_z"),
    )
    return with_rank(
        materialize(scored), ["session_date"], "anomaly_score", "rank_in_day"
    )


def _stable_asinh(value: Column) -> Column:
    """Compute ``asinh`` without the precision loss of Spark's version on large negative values."""
    return signum(value) * asinh(F.abs(value))


def _z_score_sort_key(trait: str) -> Column:
    z = col(f"z_{trait}")
    return struct(F.abs(z).alias("size"), lit(trait).alias("trait"), z.alias("z"))


def _build_session_profiles(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate event counts by name, and the count and sum of each payload field, per session."""
    measures = {name: has_event_name(name).cast("int") for name in EVENT_NAMES}
    for field, event_name in PAYLOAD_FEATURES.items():
        value = when(has_event_name(event_name), col(field).cast("double"))
        # Log scaling compresses long tails. Fixed-point integers make sums independent of row order.
        scaled = (_stable_asinh(value) * 1000).try_cast("bigint")
        measures |= {
            f"{field}_sum": scaled,
            f"{field}_count": scaled.isNotNull().cast("int"),
        }
    payload_event_names = sorted(set(PAYLOAD_FEATURES.values()))
    deduped_events = distinct_events(
        placed_events(events), list(PAYLOAD_FEATURES), of=payload_event_names
    )
    event_totals = EVENT_SESSION_JOIN.tally(
        deduped_events.withColumns(measures), sessions, sums=list(measures)
    )
    return (
        union_all([event_totals.withColumnRenamed("points", "events"), sessions])
        .groupBy(*_SESSION)
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in ("events", *measures)))
    )


def _compute_z_scores(profiles: DataFrame) -> dict[str, Column]:
    """Return each feature's z-score, or 0 where the feature is missing or has zero variance."""
    minutes = (
        seconds_between("session_start_at", "session_end_at").cast("double") / MINUTE
    )
    event_count = col("events")
    unit_weight = lit(1)
    log_event_rate = when(minutes >= 0, log1p(event_count) - log1p(minutes))
    features = {
        "no_length": (minutes.isNull().cast("double"), unit_weight),
        "length": (_stable_asinh(minutes), minutes.isNotNull().cast("int")),
        "event_rate": (log_event_rate, log_event_rate.isNotNull().cast("int")),
        **{
            f"{name}_share": (ratio(name, event_count), event_count)
            for name in EVENT_NAMES
        },
        **{
            f: (ratio(f"{f}_sum", f"{f}_count"), col(f"{f}_count"))
            for f in PAYLOAD_FEATURES
        },
    }
    baselines = profiles.agg(
        *(_baseline_stats(*feature).alias(name) for name, feature in features.items())
    ).first()
    return {
        name: zeroifnull(
            ratio((mean - baselines[name].mean) * sqrt(n), lit(baselines[name].spread))
        )
        for name, (mean, n) in features.items()
    }


def _baseline_stats(mean: Column, sample_size: Column) -> Column:
    total = F.sum(mean * sample_size)
    sum_squares = F.sum(mean * mean * sample_size)
    global_mean = ratio(total, F.sum(sample_size))
    squared_deviations = sum_squares - total * global_mean
    stddev = when(
        squared_deviations > sum_squares * 1e-9,
        sqrt(ratio(squared_deviations, count(mean))),
    )
    return struct(global_mean.alias("mean"), stddev.alias("spread"))
