"""Manage the models built into a target folder and register them in the Spark catalog."""

from threading import RLock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playmart.models.staging import EVENTS
from playmart.plans.catalog import Catalog
from playmart.plans.project import MODELS, Mart, Model, View
from playmart.sources.parquet import read_raw, table_path
from playmart.sources.schemas import RAW_TABLES
from playmart.storage.files import Folder
from playmart.storage.tables import Draft, TableStore

RAW_SCHEMA = "raw"

_RAW_TABLES = {table.name: table for table in RAW_TABLES}


class Warehouse:
    """The models built from the raw tables in ``source`` into the folder ``target``.

    The target persists the build state. Opening it registers its models in the catalog under names
    such as ``marts.retention``, so no metastore is needed between sessions. A session-local catalog
    points to the target most recently opened or published to. In a metastore, each name is reserved
    for its ``owner``, which defaults to the target. Give other targets a ``schema_prefix``, such as
    ``dev_``, to avoid name collisions.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        target: str,
        default_schema: str = "default",
        schema_prefix: str = "",
        owner: str | None = None,
    ) -> None:
        self.spark = spark
        self.source = Folder(spark, source).location
        self.store = TableStore(spark, target)
        self.default_schema = default_schema
        self.schema_prefix = schema_prefix
        self._catalog = Catalog(spark, owner or self.store.folder.location)
        self._lock = RLock()
        self._schemas: set[str] = set()
        for name in self.built:
            self._register(MODELS[name])

    @property
    def built(self) -> dict[str, dict[str, Any]]:
        """Build metadata for each published model, keyed by model name."""
        return self.store.notes.get("models", {})

    def has(self, relation: str) -> bool:
        """Return whether the relation is a raw table or a published model."""
        return relation in _RAW_TABLES or relation in self.built

    def schema_of(self, model: Model) -> str:
        """Return the model's prefixed schema name, falling back to the default schema."""
        return self.schema_prefix + (model.schema or self.default_schema)

    def read(self, relation: str) -> DataFrame:
        """Read a raw table or published model."""
        if relation in _RAW_TABLES:
            return read_raw(self.spark, self.source, _RAW_TABLES[relation])
        if relation not in self.built:
            raise KeyError(f"{relation} is not built in {self.store.folder.location}")
        if relation in self.store:
            return self.store.read(relation)
        return self._catalog.read(f"{self.schema_of(MODELS[relation])}.{relation}")

    def read_in_order(self, model_name: str) -> DataFrame:
        """Read a published model, sorted for display if it is a report."""
        return MODELS[model_name].in_order(self.read(model_name))

    def publish(self, model: Model, *drafts: Draft, **metadata: Any) -> None:
        """Commit a model's table and build metadata together, then register it in the catalog."""
        if isinstance(model, View):
            # Fail fast on a missing raw table, which the catalog would expose as an empty table.
            self.read(model.staging.raw.name)
        with self._lock:
            build_record = {"source": self.source, **metadata}
            self.store.commit(*drafts, models=self.built | {model.name: build_record})
            self._register(model)

    def _register(self, model: Model) -> None:
        name = self._name_in(self.schema_of(model), model.name)
        if isinstance(model, View):
            self._register_view(name, model)
        else:
            self._register_mart(name, model)

    def _register_view(self, name: str, view: View) -> None:
        staging, raw = view.staging, view.staging.raw
        raw_name = self._name_in(self.schema_prefix + RAW_SCHEMA, raw.name)
        location = table_path(self.built[view.name]["source"], raw.name)
        self._catalog.point_table(
            raw_name, StructType.fromDDL(raw.schema), location, nested=True
        )
        self._catalog.define_view(name, staging.view_sql(raw_name), staging.names)
        if staging is EVENTS:
            projection = (
                "* EXCEPT (properties), try_parse_json(properties) AS properties"
            )
            query = f"SELECT {projection} FROM {raw_name}"
            self._catalog.define_view(f"{raw_name}_variant", query, raw.columns)

    def _register_mart(self, name: str, mart: Mart) -> None:
        schema = self.store.schema(mart.name)
        paths = self.store.paths(mart.name)
        if mart.day_column is None:
            self._catalog.point_table(name, schema, *paths)
        else:
            partitions = dict(zip(self.store.folders(mart.name), paths, strict=True))
            location = self.store.folder.path(f"tables/{mart.name}")
            self._catalog.point_days(
                name, schema, location, mart.day_column, partitions
            )

    def _name_in(self, schema: str, relation: str) -> str:
        if schema not in self._schemas:
            self._catalog.ensure_schema(
                schema, self.store.folder.path(f"schemas/{schema}")
            )
            self._schemas.add(schema)
        return f"{schema}.{relation}"
