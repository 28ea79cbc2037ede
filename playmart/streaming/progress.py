"""Streaming player profiles, aggregated from raw events in any order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, isnotnull, lit, pmod, size, struct, when

from playmart.functions.clock import date_of
from playmart.functions.payload import with_fields
from playmart.models.staging import EVENTS
from playmart.models.subsets import placed_events
from playmart.storage.tables import Draft
from playmart.streaming.job import UpsertJob

_NUM_BUCKETS = 16


class PlayerProgress(UpsertJob):
    """Track each player's first and last activity, highest chapter, best score and latest version.

    Spark's state is one row per player, with a set that holds at most one entry per date. Min, max
    and set aggregates are unaffected by order and duplicates, so no events need to be stored.
    """

    follows = (EVENTS.raw.name,)
    output_mode = "update"
    table = "profiles"
    keys = ("player_id",)
    tables = {
        table: (
            "player_id string, first_event_at timestamp_ntz, last_event_at timestamp_ntz, "
            "active_days bigint, highest_chapter bigint, best_score bigint, "
            "last_game_version string"
        )
    }

    def _plan(self, raw_events: DataFrame) -> DataFrame:
        events = placed_events(EVENTS.stage(raw_events))
        timestamped_version = when(
            isnotnull("game_version"), struct("event_at", "game_version")
        )
        return (
            with_fields(events, ["chapter_id", "score"], of=["chapter_completed"])
            .groupBy("player_id")
            .agg(
                F.min("event_at").alias("first_event_at"),
                F.max("event_at").alias("last_event_at"),
                size(collect_set(date_of("event_at")))
                .cast("bigint")
                .alias("active_days"),
                F.max("chapter_id").alias("highest_chapter"),
                F.max("score").alias("best_score"),
                F.max(timestamped_version)["game_version"].alias("last_game_version"),
            )
        )

    def _merge(self, batch: DataFrame) -> Sequence[Draft]:
        return [self._result.upsert(batch)]

    def _partition(self) -> Column:
        return pmod(F.hash("player_id"), lit(_NUM_BUCKETS)).cast("string")
