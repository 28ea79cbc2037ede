"""Base classes for Structured Streaming jobs that commit each micro-batch exactly once."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from contextlib import suppress
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playmart.sources.parquet import read_table_stream
from playmart.storage.partitions import PartitionedTable
from playmart.storage.scratch import materialize, temporary_scratch
from playmart.storage.tables import Draft, TableStore

_DATA_LOSS_MARKER = "rows-were-dropped"


class OutOfOrderLoadError(RuntimeError):
    """An out-of-order load arrived after its state was evicted, so some of its rows were lost."""


class StreamJob(ABC):
    """A job that updates the target ``tables`` from the source tables listed in ``follows``.

    Each batch's changes are committed together with its batch id. When Spark retries the last batch
    after a crash, the id shows whether it was already applied, so no row is lost or duplicated.
    """

    follows: ClassVar[Sequence[str]]
    tables: ClassVar[Mapping[str, str]]
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, source: str, target: str) -> None:
        self.spark = spark
        self.source = source
        self.store = TableStore(spark, target)
        self.store.declare(self.tables)
        self._query: StreamingQuery | None = None

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result."""

    @abstractmethod
    def _plan(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming plan from one input stream per table in ``follows``."""

    @abstractmethod
    def _merge(self, batch: DataFrame) -> Sequence[Draft]:
        """Write the changes for one output micro-batch and return the drafts to commit."""

    def start(
        self,
        input_dir: str | None = None,
        files_per_batch: int | None = None,
        **trigger: Any,
    ) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint. ``trigger`` is passed on to Spark.

        The input tables are read from ``input_dir`` if given, and otherwise from the source.
        """
        streams = (
            read_table_stream(
                self.spark, input_dir or self.source, table, files_per_batch
            )
            for table in self.follows
        )
        writer = (
            self._plan(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.store.folder.path("checkpoint"))
            .foreachBatch(self._apply_batch)
        )
        self._query = (writer.trigger(**trigger) if trigger else writer).start()
        return self._query

    def run(
        self,
        input_dir: str | None = None,
        files_per_batch: int | None = None,
        **trigger: Any,
    ) -> None:
        """Call :meth:`start` and block until the query terminates.

        Raises :class:`OutOfOrderLoadError` once the watermark drops a row, and on every later run.
        """
        self._raise_on_loss()
        query = self.start(input_dir, files_per_batch, **trigger)
        try:
            while not query.awaitTermination(timeout=1):
                self._raise_on_loss()
        finally:
            query.stop()
        self._raise_on_loss()

    def catch_up(
        self, input_dir: str | None = None, files_per_batch: int | None = None
    ) -> None:
        """Process all available data, then stop."""
        self.run(input_dir, files_per_batch, availableNow=True)

    def _record_loss(self) -> None:
        """Write a marker file if the watermark dropped rows in the last batch.

        Spark discards old progress reports, so each is checked before the next batch is applied.
        """
        progress = self._query and self._query.lastProgress
        if progress and any(
            state.numRowsDroppedByWatermark for state in progress.stateOperators
        ):
            with suppress(FileExistsError):
                self.store.folder.create_text(_DATA_LOSS_MARKER, progress.prettyJson)

    def _raise_on_loss(self) -> None:
        self._record_loss()
        if _DATA_LOSS_MARKER in self.store.folder.names():
            raise OutOfOrderLoadError(
                f"rebuild {self.store.folder.location} by replaying its tables"
            )

    def _apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._record_loss()
        with temporary_scratch(self.spark):
            # Compute the batch even if it is already committed, as Spark's state must still advance.
            materialized = materialize(batch, self.spark)
            if (
                batch_id > self.store.notes.get("batch_id", -1)
                and not materialized.isEmpty()
            ):
                self.store.commit(*self._merge(materialized), batch_id=batch_id)
                self._after_commit(materialized)

    def _after_commit(self, batch: DataFrame) -> None:
        """Hook called after a batch is committed. Does nothing by default."""


class UpsertJob(StreamJob):
    """A streaming job that upserts into its result table, ``table``, on ``keys``."""

    table: ClassVar[str]
    keys: ClassVar[Sequence[str]]

    def result(self) -> DataFrame:
        return self._result.read()

    def _partition(self) -> Column | None:
        """Return the partition expression, or None for a result with few rows per day or load."""
        return None

    @property
    def _result(self) -> PartitionedTable:
        return PartitionedTable(self.store, self.table, self.keys, self._partition())
