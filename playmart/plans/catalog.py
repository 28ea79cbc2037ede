"""Register external tables and views in the Spark catalog. All operations are metadata-only."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from threading import RLock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playmart.plans.descriptions import COLUMN_DESCRIPTIONS, MODEL_DESCRIPTIONS
from playmart.storage.partitions import UNDATED

_OWNER = "playmart.owner"
# Replacing a relation briefly drops it. The lock hides that gap from other threads in this process.
_LOCK = RLock()


class NameConflictError(ValueError):
    """Raised when a catalog name is taken by a relation that this warehouse must not replace."""


@dataclass(frozen=True)
class Catalog:
    """Registers tables and views for a single ``owner``.

    Other users may depend on the relations in a persistent catalog, so those can be replaced only
    by the owner that created them.
    """

    spark: SparkSession
    owner: str

    @property
    def is_lasting(self) -> bool:
        """Whether the catalog is backed by a persistent metastore."""
        return self.spark.conf.get("spark.sql.catalogImplementation") != "in-memory"

    def ensure_schema(self, name: str, location: str) -> None:
        """Create a schema if it does not exist."""
        with _LOCK:
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {_quote_literal(location)}"
            )

    def point_table(
        self, name: str, schema: StructType, location: str, nested: bool = False
    ) -> None:
        """Register ``name`` as an external Parquet table at ``location``.

        An existing table with the same schema is updated atomically. Set ``nested`` to read files
        recursively from subdirectories of any name.
        """
        with _LOCK:
            if self._claim(name, "EXTERNAL"):
                table_info = self.spark.sql(f"DESCRIBE TABLE {name}").collect()
                if [
                    (row.col_name, row.data_type) for row in table_info
                ] == _column_types(schema):
                    self.spark.sql(
                        f"ALTER TABLE {name} SET LOCATION {_quote_literal(location)}"
                    )
                    return
                self.spark.sql(f"DROP TABLE {name}")
            self.spark.sql(
                f"CREATE TABLE {name} ({_columns_ddl(name, _column_types(schema))}) USING parquet "
                f"OPTIONS (recursiveFileLookup {nested}) LOCATION {_quote_literal(location)} "
                f"{self._labels(name)}"
            )

    def point_days(
        self,
        name: str,
        schema: StructType,
        location: str,
        date_col: str,
        paths: Mapping[str, str],
    ) -> None:
        """Register ``name`` as an external table partitioned by ``date_col``.

        ``paths`` maps each day to its partition location. The table is built under a temporary
        name and then swapped in, so readers never see a mix of old and new partitions.
        """
        temp_name = f"{name}_{uuid4().hex}"
        columns = [*_column_types(schema), (date_col, "date")]
        partition_specs = " ".join(
            f"PARTITION ({date_col} = {'NULL' if day == UNDATED else _quote_literal(day)}) "
            f"LOCATION {_quote_literal(path)}"
            for day, path in paths.items()
        )
        with _LOCK:
            exists = self._claim(name, "EXTERNAL")
            self.spark.sql(
                f"CREATE TABLE {temp_name} ({_columns_ddl(name, columns)}) USING parquet "
                f"PARTITIONED BY ({date_col}) LOCATION {_quote_literal(location)} {self._labels(name)}"
            )
            if paths:
                self.spark.sql(f"ALTER TABLE {temp_name} ADD {partition_specs}")
            if exists:
                self.spark.sql(f"DROP TABLE {name}")
            self.spark.sql(f"ALTER TABLE {temp_name} RENAME TO {name}")

    def define_view(self, name: str, query: str, columns: Iterable[str]) -> None:
        """Create or replace a view."""
        column_defs = _columns_ddl(name, [(column, "") for column in columns])
        with _LOCK:
            if self.is_lasting:
                self._claim(name, "VIEW")
            metadata = self._labels(name)
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {name} ({column_defs}) {metadata} AS {query}"
            )

    def read(self, name: str) -> DataFrame:
        """Read a relation as currently defined, unaffected by later changes to the catalog."""
        with _LOCK:
            return self.spark.table(name)

    def _claim(self, name: str, table_type: str) -> bool:
        """Return whether ``name`` exists. Raise ``NameConflictError`` if it cannot be replaced."""
        if not self.spark.catalog.tableExists(name):
            return False
        if self.spark.catalog.getTable(name).tableType != table_type:
            raise NameConflictError(
                f"{name} exists and is not of type {table_type}; not replacing it"
            )
        if self.is_lasting:
            owner = dict(self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(
                _OWNER
            )
            if owner != self.owner:
                raise NameConflictError(
                    f"{name} belongs to {owner or 'someone else'}; use a schema prefix"
                )
        return True

    def _labels(self, name: str) -> str:
        comment = _comment_clause(MODEL_DESCRIPTIONS.get(name.rpartition(".")[2]))
        return f"{comment} TBLPROPERTIES ('{_OWNER}' = {_quote_literal(self.owner)})"


def _column_types(schema: StructType) -> list[tuple[str, str]]:
    return [(field.name, field.dataType.simpleString()) for field in schema]


def _columns_ddl(name: str, columns: Iterable[tuple[str, str]]) -> str:
    comments = (
        COLUMN_DESCRIPTIONS if name.rpartition(".")[2] in MODEL_DESCRIPTIONS else {}
    )
    return ", ".join(
        f"`{column}` {dtype} {_comment_clause(comments.get(column))}"
        for column, dtype in columns
    )


def _comment_clause(text: str | None) -> str:
    return f"COMMENT {_quote_literal(text)}" if text else ""


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
