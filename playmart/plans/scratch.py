"""Temporary warehouses for the predefined queries."""

from collections.abc import Iterable

from pyspark.sql import SparkSession

from playmart.period import AS_OF
from playmart.plans import refresh
from playmart.plans.project import MODELS, select_models
from playmart.plans.warehouse import Warehouse
from playmart.storage.scratch import new_scratch_path

SCHEMA_PREFIX_CONF = "spark.playmart.scratchSchemaPrefix"


def get_scratch_catalog_options(spark: SparkSession) -> dict[str, str]:
    """Return the catalog options for scratch warehouses, with a schema prefix if configured.

    Scratch warehouses share one owner, so they can replace each other's relations but not those
    of a permanent target.
    """
    return {"schema_prefix": spark.conf.get(SCHEMA_PREFIX_CONF, ""), "owner": "scratch"}


def create_empty_warehouse(spark: SparkSession, source: str) -> Warehouse:
    """Create a warehouse over ``source`` with a new target in the shared scratch directory."""
    return Warehouse(
        spark,
        source,
        new_scratch_path(spark, "warehouse"),
        **get_scratch_catalog_options(spark)
    )


def build_scratch_warehouse(
    spark: SparkSession, source: str, select: Iterable[str] | None = None
) -> Warehouse:
    """Build the selected models and their upstream views in a new scratch warehouse."""
    required = {
        name for model in select_models(select) for name in (model.name, *model.inputs)
    }
    warehouse = create_empty_warehouse(spark, source)
    refresh.run(warehouse, AS_OF, required & MODELS.keys())
    return warehouse
