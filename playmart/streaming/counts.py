"""Streaming distinct counts. Both jobs deduplicate ids per group and increment stored counts."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    isnotnull,
    struct,
    when,
)

from playmart.concurrency import run_concurrently
from playmart.functions.clock import HOUR, as_utc_timestamp, date_of, duration, truncate
from playmart.incremental.reports import LATE_AFTER_HOURS
from playmart.models.daily import DAILY_DIMENSIONS, SEGMENT
from playmart.models.staging import EVENTS, PLAYERS, SESSIONS
from playmart.models.subsets import filter_started_sessions
from playmart.operators.joins import lookup, union_all
from playmart.operators.rows import with_pushdown_barrier, explode_variants
from playmart.sources.schemas import RAW_EVENTS, RAW_SESSIONS
from playmart.storage.partitions import PartitionedTable, by_day
from playmart.storage.scratch import materialize
from playmart.storage.tables import Draft
from playmart.streaming.job import UpsertJob


class HourlyEventCounts(UpsertJob):
    """Count distinct events and players per hour and event name, from deliveries in load order.

    Rows with a null or future timestamp, or over 48 hours late, go to ``set_aside``. This filter
    depends only on the row, so the watermark drops no rows: it only evicts state for closed hours.
    """

    follows = (RAW_EVENTS.deliveries,)
    output_mode = "update"
    table = "counts"
    keys = ("hour_start", "event_name")
    tables = {
        table: "hour_start timestamp_ntz, event_name string, events bigint, players bigint",
        "set_aside": f"{RAW_EVENTS.delivery_schema}, reason string",
    }
    _COUNTED = {"events": "event_id", "players": "player_id"}

    def _plan(self, event_deliveries: DataFrame) -> DataFrame:
        event_at = col("event_at")
        loaded_at = col("loaded_at")
        reason = (
            when(event_at.isNull(), "no_time")
            .when(event_at > loaded_at, "from_future")
            .when(event_at < loaded_at - duration(LATE_AFTER_HOURS * HOUR), "late")
        )
        with_raw = event_deliveries.withColumn("raw", struct("*"))
        staged = with_pushdown_barrier(
            EVENTS.stage(with_raw, keep=["raw", "loaded_at"]), "event_at"
        )
        on_time = staged.filter(reason.isNull()).withColumn(
            "hour_start", truncate(event_at, HOUR)
        )
        # An id is new if it has appeared in only one micro-batch. Unlike dropDuplicates, an
        # aggregation partially deduplicates before the shuffle.
        new_members = (
            _unpivot_members(on_time, self.keys, self._COUNTED)
            .withColumns(
                {
                    "hour_instant": as_utc_timestamp("hour_start"),
                    "batch": current_timestamp(),
                }
            )
            .withWatermark("hour_instant", f"{LATE_AFTER_HOURS + 1} hours")
            .groupBy("hour_instant", *self.keys, "counted_as", "member")
            .agg((F.min("batch") == F.max("batch")).alias("is_new"))
            .filter("is_new")
        )
        rejection = col("raw").withField("reason", reason).alias("aside")
        return union_all(
            [new_members, staged.filter(reason.isNotNull()).select(rejection)]
        )

    def _merge(self, batch: DataFrame) -> Sequence[Draft]:
        increments = _count_members(
            batch.filter("aside IS NULL"), self.keys, self._COUNTED
        )
        rejected = batch.filter("aside IS NOT NULL").select("aside.*")
        return run_concurrently(
            self.spark,
            lambda: self._result.add(increments),
            lambda: self.store.append("set_aside", rejected),
        )

    def _partition(self) -> Column:
        return by_day("hour_start")


class DailyActives(UpsertJob):
    """Count distinct players and sessions per day and segment, from raw sessions in any order.

    Sessions can arrive arbitrarily late, so seen ids are stored in a date-partitioned table rather
    than in Spark's state store. Each batch reads only the partitions it has sessions for.
    """

    _SLICE = "session_date date, platform string, country_code string, difficulty_selected string"
    follows = (RAW_SESSIONS.name,)
    table = "counts"
    keys = DAILY_DIMENSIONS
    tables = {
        table: f"{_SLICE}, active_players bigint, sessions bigint",
        "members": f"{_SLICE}, counted_as string, member string",
    }
    _COUNTED = {"active_players": "player_id", "sessions": "session_id"}

    def _plan(self, raw_sessions: DataFrame) -> DataFrame:
        sessions = filter_started_sessions(SESSIONS.stage(raw_sessions))
        with_date = sessions.withColumn("session_date", date_of("session_start_at"))
        segments = (
            PLAYERS.read(self.spark, self.source)
            .select("player_id", *SEGMENT)
            .distinct()
        )
        return _unpivot_members(
            lookup(with_date, segments, ["player_id"]), self.keys, self._COUNTED
        )

    def _merge(self, batch: DataFrame) -> Sequence[Draft]:
        members_table = PartitionedTable(
            self.store, "members", batch.columns, by_day("session_date")
        )
        new_members = materialize(members_table.unseen(batch))
        return run_concurrently(
            self.spark,
            lambda: self._result.add(
                _count_members(new_members, self.keys, self._COUNTED)
            ),
            lambda: members_table.append(new_members),
        )


def _unpivot_members(
    df: DataFrame, group_cols: Sequence[str], metrics: Mapping[str, str]
) -> DataFrame:
    """Unpivot the id columns into one row per input row and id, labeled with the metric name.

    Null ids are not counted, but are kept so that their group still appears in the result.
    """
    ids = explode_variants(
        {"counted_as": name, "member": col(column)} for name, column in metrics.items()
    )
    return df.select(*group_cols, ids)


def _count_members(
    members: DataFrame, group_cols: Sequence[str], metrics: Iterable[str]
) -> DataFrame:
    metric = when(isnotnull("member"), col("counted_as"))
    return members.groupBy(*group_cols).agg(
        *(count_if(metric == name).alias(name) for name in metrics)
    )
