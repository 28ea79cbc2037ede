"""Shared fixtures for the Spark session and source datasets."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from playmart.session import build_session
from tests.made_up import RandomTelemetry


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Build a Spark session in a daylight saving time zone, which must never affect results."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.local.dir": str(tmp_path_factory.mktemp("local")),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            # Checksum files and plan descriptions add significant overhead to jobs this small.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.artifact.isolation.enabled": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def small_source() -> str:
    """Return a source with about 500 players."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_source() -> str:
    """Return a source with about 5,000 players, enough to measure a model's accuracy."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def tangled_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Generate a source with a few players and many ties, duplicates, nulls and invalid values."""
    return RandomTelemetry(seed=2).write(tmp_path_factory.mktemp("tangled"))


@pytest.fixture(scope="session")
def crowded_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Generate a skewed source in which one account starts hundreds of sessions in a day."""
    return RandomTelemetry(seed=3).write(
        tmp_path_factory.mktemp("crowded"), sessions=6000
    )
