"""Scratch storage for intermediate results that must survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from playmart.storage.files import Folder
from playmart.storage.tables import TableStore

_LOCAL_MASTER_PATTERN = re.compile(r"local(-cluster)?(\[.*\])?")
_TEMPORARY_ROOT: ContextVar[str | None] = ContextVar("temporary_root", default=None)
_LOCAL_TEMP_DIR_LOCK = Lock()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """The path of a new folder under the cluster's shared ``spark.checkpoint.dir``."""
    return f"{_TEMPORARY_ROOT.get() or get_application_folder(spark)}/{prefix}-{uuid4().hex}"


def create_scratch_store(spark: SparkSession, prefix: str) -> TableStore:
    """Create an empty table store in a scratch directory."""
    return TableStore(spark, new_scratch_path(spark, prefix))


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, using ``spark`` if given.

    Unlike caching, this truncates the lineage. Unlike an RDD checkpoint, it supports column pruning
    and gives the optimizer accurate size statistics for choosing join strategies.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit, so long-running jobs do not leak them."""
    with Folder(spark, get_application_folder(spark)).temporary_subfolder() as root:
        token = _TEMPORARY_ROOT.set(root)
        try:
            yield
        finally:
            _TEMPORARY_ROOT.reset(token)


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's scratch root, which outlives any :func:`temporary_scratch` block.

    A shared checkpoint directory must be configured unless Spark is running locally.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        with _LOCAL_TEMP_DIR_LOCK:
            checkpoint_dir = _get_local_temp_dir().name
    return f"{checkpoint_dir.rstrip('/')}/playmart-{sc.applicationId}"


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a local fallback for the checkpoint directory, deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="playmart-", ignore_cleanup_errors=True)
