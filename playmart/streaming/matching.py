"""A stream-stream join that attributes events to sessions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence

from playmart.functions.clock import as_utc_timestamp, date_of, time_bucket
from playmart.models.staging import EVENTS, SESSIONS
from playmart.models.subsets import filter_valid_sessions
from playmart.operators.grid import SLOT_SECONDS
from playmart.operators.joins import union_all, null_safe_anti_join
from playmart.sources.schemas import DELIVERY_COLUMNS
from playmart.storage.partitions import by_day
from playmart.storage.tables import Draft
from playmart.streaming.job import UpsertJob

MAX_HOURS_APART = 72

# Any positive delay avoids dropping the rest of a load that is split across micro-batches.
_WATERMARK_DELAY = "1 hour"
_NUM_SALTS = 8


class EventSessionMatches(UpsertJob):
    """Match each event to the valid sessions that contain it, from deliveries in load order.

    Either side may arrive first, by up to 72 hours; after that Spark evicts it from the join state.
    The join keys are player, 15-minute bucket and a salt, which reduces skew from busy accounts.
    Events are written immediately, partitioned by load date, with a null session until matched.
    """

    _EVENT = ("event_delivery_id", "event_id", "player_id", "event_at", "loaded_on")
    _SESSION = ("session_delivery_id", "session_id")
    follows = (EVENTS.raw.deliveries, SESSIONS.raw.deliveries)
    table = "matches"
    keys = ("event_delivery_id", "session_delivery_id")
    tables = {
        table: (
            "event_delivery_id bigint, session_delivery_id bigint, event_id string, "
            "player_id string, event_at timestamp_ntz, session_id string, loaded_on date"
        )
    }

    def result(self) -> DataFrame:
        return super().result().drop("loaded_on")

    def _plan(
        self, event_deliveries: DataFrame, session_deliveries: DataFrame
    ) -> DataFrame:
        events = EVENTS.stage(event_deliveries, keep=DELIVERY_COLUMNS).select(
            col("delivery_id").alias("event_delivery_id"),
            "event_id",
            "player_id",
            "event_at",
            time_bucket("event_at", SLOT_SECONDS).alias("slot"),
            pmod(F.hash("delivery_id"), lit(_NUM_SALTS)).alias("salt"),
            date_of("loaded_at").alias("loaded_on"),
            as_utc_timestamp("loaded_at").alias("event_loaded"),
        )
        slot_bounds = (
            time_bucket(column, SLOT_SECONDS)
            for column in ("session_start_at", "session_end_at")
        )
        sessions = filter_valid_sessions(
            SESSIONS.stage(session_deliveries, keep=DELIVERY_COLUMNS)
        ).select(
            col("delivery_id").alias("session_delivery_id"),
            "session_id",
            "player_id",
            "session_start_at",
            "session_end_at",
            explode(sequence(*slot_bounds)).alias("slot"),
            as_utc_timestamp("loaded_at").alias("session_loaded"),
        )
        salted = sessions.withColumn("salt", explode(lit(list(range(_NUM_SALTS)))))
        join_keys = ["player_id", "slot", "salt"]
        max_load_gap = f"INTERVAL {MAX_HOURS_APART} HOURS"
        matches = (
            events.withWatermark("event_loaded", _WATERMARK_DELAY)
            .join(salted.withWatermark("session_loaded", _WATERMARK_DELAY), join_keys)
            .filter("event_at >= session_start_at AND event_at <= session_end_at")
            .filter(f"session_loaded >= event_loaded - {max_load_gap}")
            .filter(f"session_loaded <= event_loaded + {max_load_gap}")
        )
        return union_all(
            [matches.select(*self._EVENT, *self._SESSION), events.select(*self._EVENT)]
        )

    def _merge(self, batch: DataFrame) -> Sequence[Draft]:
        matches = batch.dropna(subset="session_delivery_id")
        unmatched = null_safe_anti_join(batch, matches, ["event_delivery_id"])
        stale_placeholders = matches.select(*self._EVENT)
        updates = matches.unionByName(unmatched).select(
            *self.store.schema(self.table).names
        )
        return [self._result.upsert(updates, removed=stale_placeholders)]

    def _partition(self) -> Column:
        return by_day("loaded_on")
