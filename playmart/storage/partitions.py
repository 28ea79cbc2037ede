"""Incremental table updates that rewrite only the affected partitions."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, desc, lit, when

from playmart.functions import ColumnOrName
from playmart.functions.clock import date_of
from playmart.operators.joins import union_all, null_safe_anti_join
from playmart.operators.rows import first_row_per_group
from playmart.operators.sieve import Sieve, Sifted
from playmart.storage.scratch import materialize
from playmart.storage.tables import Draft, TableStore, rebalance_for_write

UNDATED = "undated"
LONG_RUNNING = "lasting"

# Up to this size, shuffling the table is faster than running the jobs that build a key prefilter.
SMALL_TABLE_BYTES = 16 << 20


def by_day(time: ColumnOrName) -> Column:
    """Return the daily partition label for a date or timestamp."""
    return coalesce(date_of(time).cast("string"), lit(UNDATED))


def by_start_day(start: str, end: str) -> Column:
    """Label an interval by its start date, or ``LONG_RUNNING`` if it ends after the next day."""
    return when(datediff(end, start) > 1, LONG_RUNNING).otherwise(by_day(start))


def get_overlapping_partitions(days: Collection[str]) -> set[str]:
    """Return the :func:`by_start_day` labels that may overlap the given :func:`by_day` labels."""
    dates = (
        date.fromisoformat(day) for day in days if str(date.min) < day <= str(date.max)
    )
    return {LONG_RUNNING, *days, *(str(day - timedelta(1)) for day in dates)}


def collect_partition_labels(df: DataFrame, partition: Column) -> set[str]:
    """Collect the distinct partition labels to the driver.

    The result size is bounded by the date range or a fixed partition count.
    """
    return {label for (label,) in df.select(partition).distinct().collect()}


@dataclass(frozen=True)
class Candidates:
    """All rows of a table that may match a set of keys.

    ``labels`` identifies the scanned partitions, and ``sifted`` holds their prefiltered rows.
    """

    labels: set[str]
    sifted: Sifted


@dataclass(frozen=True, eq=False)
class PartitionedTable:
    """A stored table whose rows are matched on ``keys``, which may be non-unique or null.

    Without a ``partition`` expression the table is unpartitioned, which suits bounded-size reports.
    """

    store: TableStore
    name: str
    keys: Sequence[str]
    partition: Column | None = None

    def read(self, labels: Collection[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions."""
        return self.store.read(self.name, labels)

    @property
    def is_large(self) -> bool:
        """Whether the table is large enough to prefilter. This affects performance only."""
        folders = chain.from_iterable(self.store.folders(self.name).values())
        cumulative_sizes = accumulate(map(self.store.folder.size, folders))
        return any(size > SMALL_TABLE_BYTES for size in cumulative_sizes)

    def may_have(self, keys_df: DataFrame, keys: Sequence[str]) -> Column:
        """Return a prefilter predicate that matches every row whose key occurs in ``keys_df``.

        For large tables it has few false positives. For small tables it is always true.
        """
        return Sieve.of(keys_df, keys).passes(*keys) if self.is_large else lit(True)

    def sift(self, labels: set[str], key_filter: Column) -> Candidates:
        """Prefilter the given partitions with a predicate from :meth:`may_have`.

        For large tables the result is materialized, so the table is scanned only once.
        """
        prefiltered = Sifted(key_filter, self.read(labels).filter(key_filter))
        return Candidates(
            labels, prefiltered.stored() if self.is_large else prefiltered
        )

    def replace(self, df: DataFrame, arranged: bool = False) -> Draft:
        """Stage a full overwrite. Set ``arranged`` if ``df`` is already clustered by partition."""
        return self.store.replace(self.name, df, self.partition, arranged=arranged)

    def append(self, df: DataFrame) -> Draft:
        """Stage an append to the table."""
        return self.store.append(self.name, df, self.partition)

    def upsert(
        self,
        df: DataFrame,
        removed: DataFrame | None = None,
        candidates: Candidates | None = None,
        materialized: bool = False,
    ) -> Draft:
        """Stage an upsert that rewrites only the partitions affected by ``df`` and ``removed``.

        Existing rows that match a key in either input are deleted, and ``df`` is inserted. A key
        that moves to another partition must appear in ``removed`` with its previous values. In a
        large table, rows that the prefilter rules out are copied without a shuffle. Pass
        ``candidates`` covering all affected keys to avoid searching the table for them again.
        """
        if self._is_empty:
            return self.replace(df)
        if not materialized:
            df = materialize(df)
        changes_df = df if removed is None else union_all([df, removed])
        labels = self._labels(changes_df)
        if self.partition is None:
            return self.replace(
                null_safe_anti_join(self.read(), changes_df, self.keys).unionByName(df)
            )
        if candidates is None:
            existing_df = self.read(labels)
            key_filter = self.may_have(changes_df, self.keys)
            unchanged_df = existing_df.filter(~key_filter)
            candidate_df = existing_df.filter(key_filter)
        else:
            scanned_labels = candidates.labels
            prefiltered = candidates.sifted
            unchanged_df = self.read(labels & scanned_labels).filter(
                ~prefiltered.passes
            )
            unchanged_df = unchanged_df.unionByName(self.read(labels - scanned_labels))
            candidate_df = prefiltered.rows.filter(self.partition.isin(sorted(labels)))
        merged_df = null_safe_anti_join(
            candidate_df, changes_df, self.keys
        ).unionByName(df)
        result_df = unchanged_df.unionByName(
            rebalance_for_write(merged_df, self.partition)
        )
        return self.store.replace(
            self.name, result_df, self.partition, labels, arranged=True
        )

    def add(self, increments_df: DataFrame) -> Draft:
        """Add increments to the per-key totals and stage a rewrite of the affected partitions."""
        sums = (
            F.sum(name).alias(name)
            for name in increments_df.columns
            if name not in self.keys
        )
        labels = self._labels(increments_df)
        totals_df = (
            self.read(labels).unionByName(increments_df).groupBy(*self.keys).agg(*sums)
        )
        return self.store.replace(self.name, totals_df, self.partition, labels)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` by key and drop keys that already exist in the target partitions."""
        existing_df = df.limit(0) if self._is_empty else self.read(self._labels(df))
        existing_df = existing_df.select(*self.keys)
        maybe_duplicate = Sieve.of_repeats(
            union_all([df, existing_df]), self.keys
        ).passes(*self.keys)
        candidates = [
            df.filter(maybe_duplicate).withColumn("_stored", lit(False)),
            existing_df.filter(maybe_duplicate).withColumn("_stored", lit(True)),
        ]
        deduped_df = first_row_per_group(
            union_all(candidates), self.keys, [desc("_stored")]
        )
        return df.filter(~maybe_duplicate).unionByName(
            deduped_df.filter(~col("_stored")).drop("_stored")
        )

    @property
    def _is_empty(self) -> bool:
        return not self.store.folders(self.name)

    def _labels(self, df: DataFrame) -> set[str] | None:
        return (
            None
            if self.partition is None
            else collect_partition_labels(df, self.partition)
        )
