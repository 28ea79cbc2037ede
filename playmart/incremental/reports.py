"""Reports on late-arriving data: arrival delays and restatements of published metrics."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from playmart.functions.clock import HOUR, date_of, seconds_between
from playmart.incremental.deliveries import merge_deliveries
from playmart.models.daily import DAILY_DIMENSIONS, daily_activity
from playmart.operators.joins import lookup, union_all
from playmart.operators.quantiles import exact_percentiles
from playmart.operators.rows import with_pushdown_barrier

LATE_AFTER_HOURS = 48

_COMPARED_METRICS = {
    "players": "active_players",
    "sessions": "total_sessions",
    "minutes": "total_playtime_minutes",
}


def find_restatements(
    players: DataFrame,
    sessions: DataFrame,
    session_deliveries: DataFrame,
    last_published: date,
) -> DataFrame:
    """Return the published daily-active rows added, removed or changed by merging the deliveries."""
    session_date = date_of("session_start_at")
    sessions = with_pushdown_barrier(sessions, "session_start_at")
    merged = merge_deliveries(sessions, session_deliveries, "session_id")
    snapshots = {"before": sessions, "after": merged}
    metrics = struct(
        *(col(column).alias(name) for name, column in _COMPARED_METRICS.items())
    )
    daily_metrics = union_all(
        daily_activity(
            players,
            df.filter(session_date.isNull() | (session_date <= lit(last_published))),
        ).select(*DAILY_DIMENSIONS, metrics.alias(side))
        for side, df in snapshots.items()
    )
    before, after = col("before"), col("after")
    change_type = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        daily_metrics.groupBy(*DAILY_DIMENSIONS)
        .agg(*(F.max(side).alias(side) for side in snapshots))
        .filter(~before.eqNullSafe(after))
        .select(
            *DAILY_DIMENSIONS,
            change_type.alias("change_type"),
            *(
                col(side)[name].alias(f"{name}_{side}")
                for name in _COMPARED_METRICS
                for side in snapshots
            ),
        )
    )


def compute_lateness(
    tables: Mapping[str, DataFrame], late_after_hours: int = LATE_AFTER_HOURS
) -> DataFrame:
    """Summarise the delay between event time and load time for each load.

    ``tables`` maps each table name to a DataFrame with ``loaded_at`` and ``happened_at``. Rows with
    a null or future event time are counted, but excluded from the percentiles.
    """
    load_keys = ["relation", "loaded_at"]
    delay_hours = col("hours")
    delays = union_all(
        with_pushdown_barrier(df, "happened_at").withColumn("relation", lit(name))
        for name, df in tables.items()
    ).withColumn(
        "hours", seconds_between("happened_at", "loaded_at").cast("double") / HOUR
    )
    counts = {
        "deliveries": F.count("*"),
        "no_time": count_if(delay_hours.isNull()),
        "from_future": count_if(delay_hours < 0),
        "late": count_if(delay_hours > late_after_hours),
    }
    totals = delays.groupBy(*load_keys).agg(
        *(count.alias(name) for name, count in counts.items()),
        F.max(when(delay_hours >= 0, col("happened_at"))).alias("newest_at"),
    )
    percentiles = {"p50_hours": 50, "p95_hours": 95}
    delay_percentiles = exact_percentiles(
        delays.filter(delay_hours >= 0), load_keys, "hours", percentiles
    )
    return lookup(totals, delay_percentiles, load_keys).select(
        *load_keys, *counts, *percentiles, "newest_at"
    )
