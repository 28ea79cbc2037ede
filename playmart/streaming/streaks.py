"""Streaming death streak detection. Events may arrive out of order and arbitrarily late."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from playmart.concurrency import run_concurrently
from playmart.functions.clock import date_of
from playmart.models.staging import EVENTS
from playmart.models.subsets import has_event_name
from playmart.operators.joins import null_safe_semi_join, lookup, union_all
from playmart.operators.running import (
    RunningAggregate,
    time_chunks,
    with_running_aggregates,
)
from playmart.storage.partitions import by_day, collect_partition_labels
from playmart.storage.scratch import materialize
from playmart.storage.tables import Draft
from playmart.streaming.job import UpsertJob
from playmart.streaming.marks import SLIM_EVENT_SCHEMA, to_slim_events

MIN_STREAK_DEATHS = 3
PROGRESS_EVENTS = ("checkpoint_reached", "chapter_completed")


class DeathStreaks(UpsertJob):
    """Track streaks of deaths without progress, a sign of frustration; see :func:`death_streaks`.

    A late progress event can split any existing streak, so death and progress events are stored,
    partitioned by day. A per-player calendar identifies the days spanned by the streaks around a
    new event, and each batch reads and rewrites only those partitions.
    """

    follows = (EVENTS.raw.name,)
    table = "streaks"
    keys = ("player_id", "first_death_at")
    tables = {
        table: (
            "player_id string, first_death_at timestamp_ntz, last_death_at timestamp_ntz, "
            "deaths bigint, resolved_at timestamp_ntz"
        ),
        "marks": SLIM_EVENT_SCHEMA,
        "calendar": (
            "player_id string, day date, first_progress timestamp_ntz, last_progress timestamp_ntz"
        ),
    }

    def _plan(self, raw_events: DataFrame) -> DataFrame:
        return to_slim_events(raw_events).filter(
            has_event_name("player_died", *PROGRESS_EVENTS)
        )

    def _merge(self, batch: DataFrame) -> Sequence[Draft]:
        return run_concurrently(
            self.spark,
            lambda: self._revise_streaks(batch),
            lambda: self.store.append("marks", batch, by_day("event_at")),
            lambda: self.store.append("calendar", _build_progress_calendar(batch)),
        )

    def _partition(self) -> Column:
        return by_day("first_death_at")

    def _revise_streaks(self, batch: DataFrame) -> Draft:
        if not self.store.folders("marks"):
            return self._result.replace(death_streaks(batch.distinct()))
        affected_days = materialize(
            _find_affected_days(
                self.store.read("calendar"), _build_progress_calendar(batch)
            )
        )
        partitions = collect_partition_labels(affected_days, by_day("day"))
        history = _filter_to_affected_days(
            self.store.read("marks", partitions), "event_at", affected_days
        )
        stale_streaks = _filter_to_affected_days(
            self._result.read(partitions), "first_death_at", affected_days
        )
        events = materialize(history.unionByName(batch).distinct())
        return self._result.upsert(death_streaks(events), removed=stale_streaks)


def death_streaks(events: DataFrame, min_deaths: int = MIN_STREAK_DEATHS) -> DataFrame:
    """Return each player's streaks of at least ``min_deaths`` deaths with no progress in between.

    Expects deduplicated events with non-null timestamps. Deaths are grouped by the time of the next
    progress event, ``resolved_at``. On a timestamp tie, progress is ordered after the death.
    """
    per_timestamp = events.groupBy("player_id", "event_at").agg(
        count_if(has_event_name("player_died")).alias("deaths"),
        bool_or(has_event_name(*PROGRESS_EVENTS)).alias("progress"),
    )
    next_progress = RunningAggregate(
        F.min, when(col("progress"), col("event_at")), backward=True
    )
    resolved = with_running_aggregates(
        per_timestamp,
        ["player_id"],
        ["event_at"],
        time_chunks("event_at"),
        resolved_at=next_progress,
    )
    return (
        resolved.filter(col("deaths") > 0)
        .groupBy("player_id", "resolved_at")
        .agg(
            F.min("event_at").alias("first_death_at"),
            F.max("event_at").alias("last_death_at"),
            F.sum("deaths").alias("deaths"),
        )
        .filter(col("deaths") >= min_deaths)
        .select("player_id", "first_death_at", "last_death_at", "deaths", "resolved_at")
    )


def _build_progress_calendar(events: DataFrame) -> DataFrame:
    progress_at = when(has_event_name(*PROGRESS_EVENTS), col("event_at"))
    grouped = events.groupBy("player_id", date_of("event_at").alias("day"))
    return grouped.agg(
        F.min(progress_at).alias("first_progress"),
        F.max(progress_at).alias("last_progress"),
    )


def _find_affected_days(stored_days: DataFrame, new_days: DataFrame) -> DataFrame:
    """Return the (player, day) pairs in ``new_days`` and those that could share a streak with them.

    A new day affects days in both directions, up to the nearest day with progress. ``head`` flags a
    day whose start is affected, and ``tail`` a day whose end is affected.
    """

    def is_affected(agg_func: Callable[[Column], Column], order: Column) -> Column:
        window = Window.partitionBy("player_id").orderBy(order)
        boundary = when(col("new") | isnotnull("first_progress"), struct("day", "new"))
        return agg_func(boundary).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )["new"]

    return (
        union_all(
            [
                null_safe_semi_join(stored_days, new_days, ["player_id"]),
                new_days.withColumn("new", lit(True)),
            ]
        )
        .groupBy("player_id", "day")
        .agg(
            F.min("first_progress").alias("first_progress"),
            F.max("last_progress").alias("last_progress"),
            (count("new") > 0).alias("new"),
        )
        .withColumns(
            {
                "head": is_affected(F.max, asc("day")),
                "tail": is_affected(F.min, desc("day")),
            }
        )
        .filter("new OR head OR tail")
    )


def _filter_to_affected_days(
    df: DataFrame, time_col: str, affected_days: DataFrame
) -> DataFrame:
    in_affected_range = expr(
        "new OR first_progress IS NULL "
        f"OR head AND {time_col} <= first_progress OR tail AND {time_col} > last_progress"
    )
    with_date = df.withColumn("day", date_of(time_col))
    return lookup(
        with_date, affected_days, ["player_id", "day"], "semi", where=in_affected_range
    ).drop("day")
