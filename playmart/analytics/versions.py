"""Adoption, stability and payload drift metrics by game version."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    regexp_extract_all,
    when,
)

from playmart.functions.clock import DAY, MINUTE, date_of, duration
from playmart.functions.payload import EVENT_FIELDS, Kind
from playmart.functions.ratios import ratio, sum_if
from playmart.models.subsets import distinct_events, has_event_name, placed_events
from playmart.operators.joins import lookup
from playmart.operators.quantiles import ks_distance, exact_percentiles
from playmart.operators.rows import first_row_per_group
from playmart.operators.running import (
    RunningAggregate,
    time_chunks,
    with_running_aggregates,
)
from playmart.storage.scratch import materialize

_NUMERIC_FIELDS = {
    event_name: [name for name, kind in fields.items() if kind in (Kind.INT, Kind.NUM)]
    for event_name, fields in EVENT_FIELDS.items()
}


def compute_release_health(events: DataFrame) -> DataFrame:
    """Compute player counts, crash metrics and p50/p95 load times per game version and platform."""
    release_keys = ["game_version", "platform"]
    fields = ["reason", "load_time_ms"]
    lifecycle_events = distinct_events(
        events.filter(has_event_name("game_started", "game_closed")), fields
    )
    lifecycle_events = materialize(
        lifecycle_events.select(*release_keys, "player_id", "event_name", *fields)
    )

    is_crash = has_event_name("game_closed") & (col("reason") == "crash")
    count_exprs = {
        "launches": count_if(has_event_name("game_started")),
        "closes": count_if(has_event_name("game_closed")),
        "crashes": count_if(is_crash),
        "crashed_players": count_distinct(when(is_crash, col("player_id"))),
    }
    release_counts = lifecycle_events.groupBy(*release_keys).agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    load_times = exact_percentiles(
        lifecycle_events.filter(has_event_name("game_started")),
        release_keys,
        "load_time_ms",
        {"load_p50_ms": 50, "load_p95_ms": 95},
    )
    return (
        events.groupBy(*release_keys)
        .agg(count_distinct("player_id").alias("players"))
        .transform(lookup, release_counts, release_keys, nulls_match=True)
        .transform(lookup, load_times, release_keys, nulls_match=True)
        .fillna(0, list(count_exprs))
        .select(
            *release_keys,
            "players",
            "launches",
            "closes",
            "crashes",
            ratio("crashes", "closes").alias("crash_rate"),
            ratio(col("players") - col("crashed_players"), "players").alias(
                "crash_free_share"
            ),
            "load_p50_ms",
            "load_p95_ms",
        )
    )


def compute_version_adoption(events: DataFrame) -> DataFrame:
    """Compute each version's player count and share per day and platform.

    Each player counts once, under their last version of the day, so shares sum to 1. Timestamp ties
    go to the highest version, compared numerically so that 1.10.0 ranks above 1.2.0.
    """
    daily_keys = ["event_date", "platform"]
    versions_played = (
        placed_events(events)
        .dropna(subset="game_version")
        .groupBy(
            "player_id",
            date_of("event_at").alias("event_date"),
            "platform",
            "game_version",
        )
        .agg(F.max("event_at").alias("until"))
    )
    version_parts = regexp_extract_all("game_version", lit(r"\d+"), 0).cast(
        "array<double>"
    )
    latest_first = [desc("until"), desc(version_parts), desc("game_version")]
    return (
        first_row_per_group(versions_played, ["player_id", *daily_keys], latest_first)
        .groupBy(*daily_keys, "game_version")
        .agg(count("*").alias("players"))
        .withColumn(
            "share",
            ratio("players", F.sum("players").over(Window.partitionBy(*daily_keys))),
        )
    )


def compute_relaunch_rates(
    events: DataFrame,
    last_day: date,
    soon_seconds: int = 30 * MINUTE,
    horizon_days: int = 14,
) -> DataFrame:
    """Compute quick-relaunch and churn rates per game version and close reason.

    Comparing crashes with normal exits shows their impact. ``never_back_rate`` is the share of
    ``judged_closes`` (closes whose horizon has elapsed by ``last_day``) with no relaunch within the
    horizon. Events after ``last_day`` are ignored, as is a launch at the same time as the close.
    """
    event_date = date_of("event_at")
    lifecycle_events = placed_events(events).filter(
        has_event_name("game_started", "game_closed") & (event_date <= last_day)
    )
    event_counts = materialize(
        distinct_events(lifecycle_events, ["reason"], of=["game_closed"])
        .groupBy("player_id", "event_at", "event_name", "game_version", "reason")
        .count()
    )
    is_close = has_event_name("game_closed")
    event_at = col("event_at")
    next_launch_agg = RunningAggregate(F.min, when(~is_close, event_at), backward=True)
    timeline = with_running_aggregates(
        event_counts,
        ["player_id"],
        [event_at, is_close],
        time_chunks(event_at),
        back=next_launch_agg,
    )
    horizon_elapsed = event_date <= last_day - timedelta(horizon_days)
    is_churned = isnull("back") | (
        col("back") > event_at + duration(horizon_days * DAY)
    )
    close_count = F.sum("count")
    quick_relaunch_count = sum_if(
        col("back") <= event_at + duration(soon_seconds), "count"
    )
    return (
        timeline.filter(is_close)
        .groupBy("game_version", "reason")
        .agg(
            close_count.alias("closes"),
            ratio(quick_relaunch_count, close_count).alias("soon_back_rate"),
            sum_if(horizon_elapsed, "count").alias("judged_closes"),
            ratio(
                sum_if(horizon_elapsed & is_churned, "count"),
                sum_if(horizon_elapsed, "count"),
            ).alias("never_back_rate"),
        )
    )


def compute_value_drift(events: DataFrame) -> DataFrame:
    """Compute each version's KS distance from all versions combined, per numeric payload field.

    Detects changes that do not affect the schema, such as a new unit or a rebalanced weapon.
    """
    fields = sorted({field for fields in _NUMERIC_FIELDS.values() for field in fields})
    value_maps = []
    for event_name, event_fields in _NUMERIC_FIELDS.items():
        entries = ", ".join(f"'{field}', double({field})" for field in event_fields)
        value_maps.append(when(has_event_name(event_name), F.expr(f"map({entries})")))
    values = distinct_events(events, fields).select(
        "event_name",
        "game_version",
        explode(coalesce(*value_maps)).alias("field_name", "value"),
    )
    return ks_distance(values, ["event_name", "field_name"], "game_version", "value")
