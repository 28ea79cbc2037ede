"""Per-job copies of staged tables, with all applied deliveries merged in.

Raw tables are stored in arrival order, so any lookup requires a full scan. Each copy is instead
partitioned by day, with a narrow index mapping ids and players to the days they have had rows on.
An increment reads the index and the relevant partitions, and rewrites only those that change.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, explode_outer, lit, struct, when

from playmart.concurrency import run_concurrently
from playmart.functions.clock import date_of
from playmart.incremental.deliveries import get_latest_deliveries
from playmart.models.staging import EVENTS, PLAYERS, SESSIONS, StagingModel
from playmart.operators.joins import null_safe_semi_join, lookup, union_all
from playmart.operators.rows import with_pushdown_barrier
from playmart.operators.sieve import Sieve, Sifted
from playmart.sources.schemas import DELIVERY_COLUMNS
from playmart.storage.partitions import (
    LONG_RUNNING,
    Candidates,
    PartitionedTable,
    by_day,
    by_start_day,
    collect_partition_labels,
)
from playmart.storage.scratch import materialize
from playmart.storage.tables import Draft, TableStore

# Timestamp columns that determine a row's partition. Players have none and use a single partition.
_TIME_COLUMNS = {
    PLAYERS: (),
    SESSIONS: ("session_start_at", "session_end_at"),
    EVENTS: ("event_at",),
}


@dataclass(frozen=True)
class ChangeSet:
    """Changes to a table in one increment: ``incoming`` rows replace ``outgoing`` rows."""

    before: "MergedTable"
    after: "MergedTable"
    incoming: DataFrame
    outgoing: DataFrame
    drafts: Sequence[Draft]

    @property
    def versions(self) -> DataFrame:
        """The union of the incoming and outgoing rows."""
        return self.incoming.unionByName(self.outgoing)


@dataclass(frozen=True)
class MergedTable:
    """A copy of a staged table with deliveries merged in, stored under ``name``."""

    store: TableStore
    name: str
    staging: StagingModel

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        return self._rows.read(partitions).drop(*DELIVERY_COLUMNS)

    def starting_on(self, days: Collection[str]) -> DataFrame:
        """Return rows whose start timestamp falls on one of ``days``."""
        return self.read({*days, LONG_RUNNING}).filter(
            by_day(self._times[0]).isin(sorted(days))
        )

    def days_of(self, lookup_keys: DataFrame, key: str) -> set[str]:
        """Return the days with current or past rows for the ids or players in ``lookup_keys``."""
        return self._days_of(
            lookup_keys, key, self._rows.may_have(lookup_keys, [key]), [self._index]
        )

    def having(self, lookup_keys: DataFrame, key: str) -> DataFrame:
        """Return rows for the ids or players in ``lookup_keys``, using null-safe matching."""
        return self._having(lookup_keys, key).drop(*DELIVERY_COLUMNS)

    def candidates_in(
        self, table: PartitionedTable, lookup_keys: DataFrame, key: str
    ) -> Candidates:
        """Return rows of another ``table`` that may match the ids or players in ``lookup_keys``.

        ``table`` must use the same day partitioning and may contain rows that were not copied.
        """
        may_match = table.may_have(lookup_keys, [key])
        indexes = [
            name for name in (self._index, self._uncopied_index) if name in self.store
        ]
        return table.sift(
            {*self._days_of(lookup_keys, key, may_match, indexes), LONG_RUNNING},
            may_match,
        )

    def during(
        self,
        intervals: DataFrame,
        start: str,
        end: str,
        *other_tables: PartitionedTable,
    ) -> DataFrame:
        """Return rows on days that may overlap their player's ``intervals``.

        Reads from both this table and ``other_tables``.
        """
        valid_intervals = intervals.filter(col(start) <= col(end))
        day_ranges = (
            valid_intervals.groupBy(by_day(start)).agg(F.max(by_day(end))).collect()
        )
        tables = (self._rows, *other_tables)
        days = {day for table in tables for day in self.store.folders(table.name)}
        overlapping_days = {
            day
            for day in days
            if any(first <= day <= last for first, last in day_ranges)
        }
        df = union_all(table.read(overlapping_days) for table in tables).select(
            self.read(()).columns
        )
        if not any(table.is_large for table in tables):
            return df

        # Intervals that extend past the next day get a null date, which acts as a wildcard.
        any_day = lit(None).cast("date")
        dates = when(datediff(end, start) <= 1, array(date_of(start), date_of(end)))
        player_days = valid_intervals.select(
            "player_id", explode_outer(dates).alias("day")
        )
        prefilter = Sieve.of(player_days, player_days.columns)
        day = date_of(self._times[0])
        return df.filter(
            prefilter.passes("player_id", day) | prefilter.passes("player_id", any_day)
        )

    def begin(self, staged: DataFrame, subset: Sifted | None = None) -> list[Draft]:
        """Write the initial copy of a staged raw table, optionally limited to ``subset``.

        Excluded rows get a separate index, so lookups in the copy do not have to scan their entries.
        """
        null_delivery_columns = (
            "bigint(NULL) AS delivery_id",
            "cast(NULL AS timestamp_ntz) AS loaded_at",
        )
        copied_rows = staged if subset is None else subset.rows
        draft = self._rows.replace(
            with_pushdown_barrier(copied_rows, *self._times).selectExpr(
                "*", *null_delivery_columns
            )
        )
        if not self._times:
            return [draft]
        rows_by_index = {
            self._index: self.store.preview(draft) if subset is None else copied_rows
        }
        if subset is not None:
            rows_by_index[self._uncopied_index] = staged.filter(~subset.passes)
        return [
            draft,
            *(
                self.store.replace(name, self._entries(rows_by_index[name]))
                for name in rows_by_index
            ),
        ]

    def merge(self, deliveries: DataFrame | None) -> ChangeSet:
        """Upsert deliveries and return the changes, ignoring any no newer than the stored row."""
        if deliveries is None:
            return ChangeSet(self, self, self.read(()), self.read(()), drafts=())
        key = self.staging.raw.id_column
        latest = materialize(get_latest_deliveries(deliveries, [key]))
        existing = materialize(self._having(latest, key))
        version = struct("loaded_at", "delivery_id")
        existing_versions = existing.dropna(subset="delivery_id").select(
            key, version.alias("known")
        )
        incoming = materialize(
            lookup(
                latest, existing_versions, [key], "anti", where=version <= col("known")
            )
        )
        outgoing = materialize(null_safe_semi_join(existing, incoming, [key]))
        writes = [
            lambda: self._rows.upsert(incoming, removed=outgoing, materialized=True)
        ]
        if self._times:
            writes.append(
                lambda: self.store.append(self._index, self._entries(incoming))
            )
        drafts = run_concurrently(self.store.spark, *writes)
        incoming, outgoing = (df.drop(*DELIVERY_COLUMNS) for df in (incoming, outgoing))
        return ChangeSet(
            self,
            replace(self, store=self.store.after(*drafts)),
            incoming,
            outgoing,
            drafts,
        )

    @property
    def _times(self) -> Sequence[str]:
        return _TIME_COLUMNS[self.staging]

    @property
    def _rows(self) -> PartitionedTable:
        partition_fn = by_start_day if len(self._times) > 1 else by_day
        partition = partition_fn(*self._times) if self._times else None
        return PartitionedTable(
            self.store, self.name, [self.staging.raw.id_column], partition
        )

    @property
    def _index(self) -> str:
        return f"{self.name}_index"

    @property
    def _uncopied_index(self) -> str:
        return f"{self.name}_uncopied_index"

    def _entries(self, df: DataFrame) -> DataFrame:
        day = by_day(self._times[0]).alias("day")
        return df.select(self.staging.raw.id_column, "player_id", day)

    def _days_of(
        self,
        lookup_keys: DataFrame,
        key: str,
        may_match: Column,
        indexes: Sequence[str],
    ) -> set[str]:
        index_entries = union_all(map(self.store.read, indexes)).filter(may_match)
        return collect_partition_labels(
            null_safe_semi_join(index_entries, lookup_keys, [key]), col("day")
        )

    def _having(self, lookup_keys: DataFrame, key: str) -> DataFrame:
        may_match = self._rows.may_have(lookup_keys, [key])
        partitions = None
        if self._times:
            partitions = {
                *self._days_of(lookup_keys, key, may_match, [self._index]),
                LONG_RUNNING,
            }
        return null_safe_semi_join(
            self._rows.read(partitions).filter(may_match), lookup_keys, [key]
        )
