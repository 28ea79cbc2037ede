"""Append to multiple source tables without losing or duplicating rows after a crash."""

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from playmart.concurrency import map_concurrently
from playmart.sources.parquet import table_path
from playmart.storage.files import Folder


class LandingZone:
    """A source directory that receives append-only loads.

    Each load is written to a staging directory and committed atomically. Its tables are then moved
    to their final paths. Opening the landing zone completes any moves interrupted by a crash.
    """

    def __init__(self, spark: SparkSession, source: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, source)
        for load_id in self._folder.names("_loads/accepted"):
            self._move_into_place(load_id)

    def __contains__(self, table: str) -> bool:
        return bool(self._folder.names(table_path(".", table)))

    def add(self, tables: Mapping[str, DataFrame]) -> None:
        """Append rows to the named tables, creating those that do not exist."""
        load_id = uuid4().hex

        def stage_table(table: str) -> None:
            tables[table].write.parquet(
                self._folder.path(f"_loads/writing/{load_id}/{table}")
            )

        map_concurrently(self._spark, stage_table, tables)
        self._folder.move(f"_loads/writing/{load_id}", f"_loads/accepted/{load_id}")
        self._move_into_place(load_id)

    def _move_into_place(self, load_id: str) -> None:
        accepted_dir = f"_loads/accepted/{load_id}"
        for table in self._folder.names(accepted_dir):
            self._folder.move(
                f"{accepted_dir}/{table}", f"{table_path('.', table)}/{load_id}"
            )
        self._folder.move(accepted_dir, f"_loads/done/{load_id}")
