"""Streaming sessionization into visits. Events may arrive out of order and arbitrarily late."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, explode

from playmart.analytics.visits import (
    VISIT_GAP_SECONDS,
    merge_visit_fragments,
    build_visit_fragments,
)
from playmart.concurrency import run_concurrently
from playmart.functions.clock import duration
from playmart.models.staging import EVENTS
from playmart.models.subsets import has_event_name
from playmart.operators.joins import null_safe_semi_join, union_all, null_safe_anti_join
from playmart.storage.partitions import (
    PartitionedTable,
    by_day,
    by_start_day,
    collect_partition_labels,
    get_overlapping_partitions,
)
from playmart.storage.scratch import materialize
from playmart.storage.tables import Draft
from playmart.streaming.job import UpsertJob
from playmart.streaming.marks import DEDUP_KEY, DEDUP_KEY_SCHEMA, to_slim_events

_COUNTED_EVENTS = {
    "deaths": "player_died",
    "kills": "enemy_killed",
    "chapters_completed": "chapter_completed",
}


class Visits(UpsertJob):
    """Sessionize new events, extending or merging nearby visits without rereading their events."""

    follows = (EVENTS.raw.name,)
    table = "visits"
    keys = ("player_id", "started_at")
    tables = {
        table: (
            "player_id string, started_at timestamp_ntz, ended_at timestamp_ntz, "
            "events bigint, deaths bigint, kills bigint, chapters_completed bigint"
        ),
        "seen": DEDUP_KEY_SCHEMA,
    }

    def _plan(self, raw_events: DataFrame) -> DataFrame:
        return to_slim_events(raw_events)

    def _merge(self, batch: DataFrame) -> Sequence[Draft]:
        dedup_table = PartitionedTable(
            self.store, "seen", DEDUP_KEY, by_day("event_at")
        )
        new_events = materialize(dedup_table.unseen(batch))
        return run_concurrently(
            self.spark,
            lambda: self._extend_visits(new_events),
            lambda: dedup_table.append(new_events.select(*DEDUP_KEY)),
        )

    def _partition(self) -> Column:
        return by_start_day("started_at", "ended_at")

    def _extend_visits(self, events: DataFrame) -> Draft:
        counts = {
            name: count_if(has_event_name(event))
            for name, event in _COUNTED_EVENTS.items()
        }
        counts = {"events": count("*"), **counts, "new_events": count("*")}
        boundary_days = (
            by_day(col("event_at") + duration(sign * VISIT_GAP_SECONDS))
            for sign in (-1, 1)
        )
        partitions = get_overlapping_partitions(
            collect_partition_labels(events, explode(array(*boundary_days)))
        )
        stored = null_safe_semi_join(
            self._result.read(partitions), events, ["player_id"]
        )
        fragments = union_all([stored, build_visit_fragments(events, counts)])
        merged = materialize(merge_visit_fragments(fragments, list(counts)))
        changed = merged.filter("new_events > 0").drop("new_events")
        return self._result.upsert(
            changed, removed=null_safe_anti_join(stored, merged, self.keys)
        )
