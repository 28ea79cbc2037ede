"""Parquet table storage with atomic multi-table commits.

Overwriting a Parquet directory in place exposes partial writes to readers and loses the old data if
the job fails. Instead, every write goes to a new directory, and a small versioned JSON manifest
records the current directories along with the job's progress. This module never deletes data.
"""

import json
from collections.abc import Collection, Mapping, Sequence
from copy import copy
from dataclasses import dataclass
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from playmart.storage.files import Folder
from playmart.storage.writing import write_folder, write_partitioned

_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"


def rebalance_for_write(df: DataFrame, partition: Column) -> DataFrame:
    """Rebalance by partition to produce well-sized output files and split skewed partitions."""
    return (
        df.withColumn(_PARTITION_COLUMN, partition)
        .hint("rebalance", _PARTITION_COLUMN)
        .drop(_PARTITION_COLUMN)
    )


@dataclass(frozen=True)
class Draft:
    """A staged write that is not visible to readers until it is committed.

    It overwrites the partitions in ``replaces``, or the whole table if ``replaces`` is None.
    """

    table: str
    schema: StructType
    folders: dict[str, str]
    replaces: Collection[str] | None = None

    @classmethod
    def empty(cls, table: str, schema: StructType) -> "Draft":
        """Return a draft that creates an empty table or truncates an existing one."""
        return cls(table, schema, folders={})


class TableStore:
    """The tables under one directory, opened at the latest committed snapshot.

    Only one writer process is supported at a time; a concurrent writer fails on commit.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, location)
        self._commits = Folder(spark, self.folder.path("commits"))
        self._lock = Lock()
        self._state = {"version": 0, "tables": {}, "notes": {}}
        if commit_files := self._commits.names():
            self._state = json.loads(self._commits.read_text(commit_files[-1]))

    def __contains__(self, table: str) -> bool:
        return table in self._state["tables"]

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._state["version"]

    @property
    def notes(self) -> dict[str, Any]:
        """The job metadata recorded with the commits."""
        return self._state["notes"]

    def folders(self, table: str) -> dict[str, list[str]]:
        """Return the data directories of each table partition, relative to the store root."""
        return self._state["tables"][table]["folders"] if table in self else {}

    def paths(self, table: str, partitions: Collection[str] | None = None) -> list[str]:
        """Return the full data directory paths for a table or the given partitions."""
        return [
            self.folder.path(folder)
            for label, folders in self.folders(table).items()
            if partitions is None or label in partitions
            for folder in folders
        ]

    def schema(self, table: str) -> StructType:
        """Return the schema of a table."""
        if table not in self:
            raise KeyError(f"no table {table} in {self.folder.location}")
        return StructType.fromJson(self._state["tables"][table]["schema"])

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of a table or the given partitions. Later commits do not affect it."""
        return self._scan(self.schema(table), self.paths(table, partitions))

    def preview(self, draft: Draft) -> DataFrame:
        """Read a draft's uncommitted rows, so the job that wrote it can validate or reuse them."""
        return self._scan(
            draft.schema, [*map(self.folder.path, draft.folders.values())]
        )

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition: Column | None = None,
        only: Collection[str] | None = None,
        arranged: bool = False,
    ) -> Draft:
        """Stage an overwrite of the whole table, or of the partitions listed in ``only``.

        ``partition`` must produce non-null labels that are valid directory names. Set ``arranged``
        to skip the shuffle when ``df`` is already clustered with few labels per task.
        """
        output_df = (
            df if arranged or partition is None else rebalance_for_write(df, partition)
        )
        return Draft(table, df.schema, self._write(table, output_df, partition), only)

    def append(
        self, table: str, df: DataFrame, partition: Column | None = None
    ) -> Draft:
        """Stage an append to a table."""
        return self.replace(table, df, partition, only=())

    def split(
        self,
        df: DataFrame,
        target_table: Column,
        table_columns: Mapping[str, Sequence[str]],
    ) -> list[Draft]:
        """Route each row to its ``target_table`` in one pass, and return one draft per table.

        Each draft exposes only the columns listed for its table in ``table_columns``.
        """
        routed_df = df.withColumn(_PARTITION_COLUMN, target_table)
        folders = self._write_labelled(
            f"tables/{min(table_columns)}/{uuid4().hex}", routed_df
        )
        return [
            Draft(
                table,
                df.select(*columns).schema,
                {t: f for t, f in folders.items() if t == table},
            )
            for table, columns in table_columns.items()
        ]

    def after(self, *drafts: Draft) -> "TableStore":
        """Return a snapshot of the store with the drafts applied, without committing them."""
        snapshot = copy(self)
        snapshot._state = self._state | {"tables": dict(self._state["tables"])}
        for draft in drafts:
            existing = {} if draft.replaces is None else snapshot.folders(draft.table)
            folders = {
                label: existing[label]
                for label in existing
                if label not in draft.replaces
            }
            for label, folder in draft.folders.items():
                folders[label] = [*folders.get(label, ()), folder]
            entry = {"schema": draft.schema.jsonValue(), "folders": folders}
            snapshot._state["tables"][draft.table] = entry
        return snapshot

    def commit(self, *drafts: Draft, **notes: Any) -> None:
        """Atomically commit the drafts and the job metadata in ``notes``."""
        with self._lock:
            metadata = {"version": self.version + 1, "notes": self.notes | notes}
            state = self.after(*drafts)._state | metadata
            self._commits.create_text(
                f"{state['version']:012d}.json", json.dumps(state)
            )
            self._state = state

    def declare(self, schemas: Mapping[str, str]) -> None:
        """Create any missing tables as empty tables, using the given DDL schemas."""
        missing = [table for table in schemas if table not in self]
        if missing:
            self.commit(
                *(Draft.empty(t, StructType.fromDDL(schemas[t])) for t in missing)
            )

    def save(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table, commit immediately, and return the stored rows."""
        self.commit(self.replace(table, df))
        return self.read(table)

    def unused_folders(self) -> list[str]:
        """List directories orphaned by superseded or abandoned writes, for cleanup between runs."""
        referenced_dirs = {
            "/".join(folder.split("/")[:3])
            for table in self._state["tables"]
            for folders in self.folders(table).values()
            for folder in folders
        }
        write_dirs = (
            f"tables/{table}/{write_id}"
            for table in self.folder.names("tables")
            for write_id in self.folder.names(f"tables/{table}")
        )
        return [
            self.folder.path(path) for path in write_dirs if path not in referenced_dirs
        ]

    def _scan(self, schema: StructType, paths: list[str]) -> DataFrame:
        if not paths:
            columns = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(1).select(*columns).filter(lit(False))
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(
        self, table: str, df: DataFrame, partition: Column | None
    ) -> dict[str, str]:
        folder = f"tables/{table}/{uuid4().hex}"
        if partition is None:
            write_folder(df, self.folder.path(folder))
            return {_DEFAULT_PARTITION: folder}
        return self._write_labelled(folder, df.withColumn(_PARTITION_COLUMN, partition))

    def _write_labelled(self, folder: str, df: DataFrame) -> dict[str, str]:
        write_partitioned(df, self.folder.path(folder), _PARTITION_COLUMN)
        return {
            name.partition("=")[2]: f"{folder}/{name}"
            for name in self.folder.names(folder)
        }
