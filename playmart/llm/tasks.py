"""Helpers for running this package's Python functions in Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Hashable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.llm.arrays import slice_texts
from playmart.storage.files import Folder
from playmart.storage.scratch import get_application_folder

Columns = Sequence
Helper = TypeVar("Helper")

ROW_KEY_TYPE = "struct<unnamed: boolean, doc_id: long, content: long>"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PACKAGE_DIR = Path(__file__).parents[1]
_SHIPPED_APPS: set[str] = set()
_SHIP_LOCK = Lock()
_WORKER_CACHE = {}


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on all executors, unless it was submitted as an archive."""
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if sc.applicationId in _SHIPPED_APPS or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        folder = Folder(spark, get_application_folder(spark))
        folder.create("playmart-library.zip", buffer.getvalue())
        sc.addPyFile(folder.path("playmart-library.zip"))
        _SHIPPED_APPS.add(sc.applicationId)


def get_worker_cached(key: Hashable, factory: Callable[[], Helper]) -> Helper:
    """Return a large object cached on the Python worker across tasks. A new key evicts it."""
    if key not in _WORKER_CACHE:
        _WORKER_CACHE.clear()
        _WORKER_CACHE[key] = factory()
    return _WORKER_CACHE[key]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield columns in ``ddl`` order."""
    ship_library(df.sparkSession)
    schema = arrow_schema(ddl)

    def process_partition(batches):
        for columns in func(batches):
            yield from to_arrow_table(columns, schema).to_batches()
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, ddl)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], ddl: str
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. The caller must bound the group size.

    The partition count is fixed because these groups cost far more to process than their size suggests.
    """
    ship_library(df.sparkSession)
    schema = arrow_schema(ddl)
    grouped = df.repartition(get_shuffle_partitions(df), key).groupBy(key)
    return grouped.applyInArrow(lambda group: to_arrow_table(func(group), schema), ddl)


def map_texts(
    documents: DataFrame,
    func: Callable[[pa.Array], pa.Array],
    ddl: str,
    slice_bytes: int,
) -> Column:
    """Return a column that applies ``func`` to ``text`` in chunks of about ``slice_bytes``."""
    ship_library(documents.sparkSession)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [func(texts[chunk]) for chunk in slice_texts(texts, slice_bytes)]
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    return arrow_udf(process_batch, ddl)(col("text").cast("string"))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action instead of waiting for garbage collection.

    The setting applies to the whole session while the context is active.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def select_ids_and_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    text = coalesce(col("text").cast("string"), lit(""))
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"), text.alias("text")
    )


def row_key() -> Column:
    """Build a ``ROW_KEY_TYPE`` key that sorts by ID (nulls last) and breaks ties by text hash."""
    doc_id = col("doc_id").cast("long")
    text = coalesce(col("text").cast("string"), lit(""))
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        xxhash64(text).alias("content"),
    )


def text_hash_fraction() -> Column:
    """Hash ``text`` to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64("text"), 11) / 2**53


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_arrow_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    """Build an Arrow table with the given ``schema`` from lists, NumPy arrays or Arrow arrays."""
    return pa.Table.from_arrays(list(columns), schema=schema)
