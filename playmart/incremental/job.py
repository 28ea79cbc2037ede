"""Base class for incremental jobs."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    isnull,
    lit,
    translate,
)

from playmart.concurrency import run_concurrently
from playmart.incremental.deliveries import compute_increment_cutoffs, is_loaded_by
from playmart.models.staging import StagingModel
from playmart.operators.joins import union_all
from playmart.sources.parquet import read_deliveries
from playmart.sources.schemas import DELIVERY_COLUMNS
from playmart.storage.scratch import temporary_scratch
from playmart.storage.tables import Draft, TableStore

# Number of deliveries already applied, keyed by table and load.
Ledger = dict[str, int]


class IncrementalJob(ABC):
    """Builds ``table`` from a source's raw tables, then updates it incrementally from deliveries.

    Each increment commits its changes, rejected deliveries and load ledger atomically, so a failed
    job is safe to rerun. A load is applied whenever its row count exceeds the ledger's, and
    applying it is idempotent. Loads may therefore arrive in parts and out of order.
    """

    follows: ClassVar[Sequence[StagingModel]]
    table: ClassVar[str]

    def __init__(self, spark: SparkSession, source: str, target: str) -> None:
        self.spark = spark
        self.source = source
        self.store = TableStore(spark, target)

    @abstractmethod
    def _build(self, *staged_dfs: DataFrame) -> list[Draft]:
        """Write the initial output from the staged upstream tables, as a full refresh would."""

    @abstractmethod
    def _apply(
        self, new_deliveries: Mapping[StagingModel, DataFrame], ledger: Ledger
    ) -> list[Draft]:
        """Write the changes from newly staged deliveries. ``ledger`` already includes them."""

    def result(self) -> DataFrame:
        """Read the job's output table."""
        return self.store.read(self.table)

    def rejected(self, staging: StagingModel) -> DataFrame:
        """Return the raw deliveries rejected so far for having a null id."""
        return self.store.read(self._rejects(staging))

    def catch_up(self, through: datetime | None = None) -> bool:
        """Build the table if needed, then apply pending loads up to ``through`` in one increment.

        Applies all pending loads by default. Returns True if any were applied.
        """
        with temporary_scratch(self.spark):
            if self._ledger is None:
                self.store.declare(
                    {self._rejects(s): s.raw.delivery_schema for s in self.follows}
                )
                staged_dfs = (
                    staging.read(self.spark, self.source) for staging in self.follows
                )
                self._commit(self._build(*staged_dfs), ledger={})
            deliveries = self._read_deliveries()
            pending_loads = self._pending(deliveries, through or datetime.max)
            if pending_loads:
                self._step(deliveries, pending_loads)
        return bool(pending_loads)

    def catch_up_in_steps(self, num_increments: int) -> None:
        """Apply all loads in several increments to limit the work lost on failure."""
        for cutoff in compute_increment_cutoffs(
            self._read_deliveries().values(), num_increments
        ) or [None]:
            self.catch_up(cutoff)

    @property
    def _ledger(self) -> Ledger | None:
        """The committed ledger, or None if the table has not been built yet."""
        return self.store.notes.get(f"{self.table}.ledger")

    def _commit(self, drafts: Sequence[Draft], ledger: Ledger) -> None:
        self.store.commit(*drafts, **{f"{self.table}.ledger": ledger})

    def _delivered(self, staging: StagingModel, ledger: Ledger) -> DataFrame:
        """Return the staged deliveries for all loads recorded in ``ledger``."""
        deliveries = staging.read_deliveries(self.spark, self.source)
        return deliveries.filter(_load_key(staging).isin(list(ledger)))

    def _read_deliveries(self) -> dict[StagingModel, DataFrame]:
        return {
            s: read_deliveries(self.spark, self.source, s.raw) for s in self.follows
        }

    def _rejects(self, staging: StagingModel) -> str:
        return f"{self.table}.rejected_{staging.raw.deliveries}"

    def _pending(
        self, deliveries: Mapping[StagingModel, DataFrame], through: datetime
    ) -> list[Row]:
        """Return the ``size`` and ``rejects`` counts for each table and load with new rows."""
        all_deliveries = union_all(
            df.filter(is_loaded_by(through) | isnull("loaded_at")).select(
                lit(staging.name).alias("relation"),
                _load_key(staging).alias("load"),
                isnull(staging.raw.id_column).alias("rejected"),
            )
            for staging, df in deliveries.items()
        )
        aggregations = count("*").alias("size"), count_if("rejected").alias("rejects")
        loads = all_deliveries.groupBy("relation", "load").agg(*aggregations).collect()
        return [load for load in loads if load.size > self._ledger.get(load.load, 0)]

    def _step(
        self, deliveries: Mapping[StagingModel, DataFrame], pending_loads: Sequence[Row]
    ) -> None:
        new_deliveries, reject_writes = {}, []
        for staging, df in deliveries.items():
            rejects_by_load = {
                load.load: load.rejects
                for load in pending_loads
                if load.relation == staging.name
            }
            pending_rows = df.filter(_load_key(staging).isin(list(rejects_by_load)))
            has_null_id = isnull(staging.raw.id_column)
            if rejects_by_load:
                new_deliveries[staging] = staging.stage(
                    pending_rows.filter(~has_null_id), keep=DELIVERY_COLUMNS
                )
            if any(rejects_by_load.values()):
                replace_args = (
                    self._rejects(staging),
                    pending_rows.filter(has_null_id),
                    _load_key(staging),
                    rejects_by_load,
                )
                reject_writes.append(partial(self.store.replace, *replace_args))
        ledger = self._ledger | {load.load: load.size for load in pending_loads}
        change_drafts, *reject_drafts = run_concurrently(
            self.spark, partial(self._apply, new_deliveries, ledger), *reject_writes
        )
        self._commit([*change_drafts, *reject_drafts], ledger)


def _load_key(staging: StagingModel) -> Column:
    """Build a delivery's ledger key from its table name and load timestamp.

    Deliveries with a null ``loaded_at`` form a single load that precedes all others.
    """
    return concat_ws(
        "-", lit(staging.name), translate(col("loaded_at").cast("string"), " :", "T")
    )
