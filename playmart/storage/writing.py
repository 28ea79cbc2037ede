"""Parquet write helpers and settings for stored tables."""

import re
from collections import Counter
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

_CODEC = "zstd"
_OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
# Exceeds the number of files that Spark packs into one scan task by default.
_MAX_OPEN_FILES = 40
_SCAN_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
_MAX_SCAN_BYTES = 16 << 20

_LOCK = Lock()
_CONF_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()
_ORIGINAL_CONF_VALUES: dict[tuple[SparkSession, str], str] = {}


def write_folder(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet to a new directory."""
    df.write.parquet(path, compression=_CODEC)


def write_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Write ``df`` as Parquet to a new directory, partitioned by ``partition_col``.

    A task with few partition values keeps a writer open for each, avoiding a sort and spill.
    """
    with _override_conf(df.sparkSession, _OPEN_FILES_CONF, _MAX_OPEN_FILES):
        df.write.parquet(path, partitionBy=partition_col, compression=_CODEC)


def limit_scan_partition_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the scan partition size so that tasks can sort without spilling."""
    number, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(_SCAN_BYTES_CONF).lower()
    ).groups()
    current_bytes = int(number) * 1024 ** "bkmgtp".index(unit or "b")
    return _override_conf(spark, _SCAN_BYTES_CONF, min(current_bytes, _MAX_SCAN_BYTES))


@contextmanager
def _override_conf(spark: SparkSession, conf_key: str, value: int) -> Iterator[None]:
    """Temporarily override a Spark config value.

    The config is session-wide, so the override is reference-counted and the original value is
    restored only after the last concurrent write finishes.
    """
    override_key = (spark, conf_key)
    with _LOCK:
        if not _CONF_REF_COUNTS[override_key]:
            _ORIGINAL_CONF_VALUES[override_key] = spark.conf.get(conf_key)
            spark.conf.set(conf_key, value)
        _CONF_REF_COUNTS[override_key] += 1
    try:
        yield
    finally:
        with _LOCK:
            _CONF_REF_COUNTS[override_key] -= 1
            if not _CONF_REF_COUNTS[override_key]:
                del _CONF_REF_COUNTS[override_key]
                spark.conf.set(conf_key, _ORIGINAL_CONF_VALUES.pop(override_key))
