"""Read source directories, where each table is a ``<table>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from playmart.sources.schemas import SCHEMAS, RawTable


def table_path(source: str, name: str) -> str:
    """Return the path of a table in a source directory."""
    return f"{str(source).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a table with its declared schema, ignoring any extra columns in the files."""
    reader = spark.read.schema(SCHEMAS[name])
    return reader.parquet(table_path(source, name), recursiveFileLookup=True)


def read_raw(spark: SparkSession, source: str, table: RawTable) -> DataFrame:
    """Read a raw table."""
    return read_table(spark, source, table.name)


def read_deliveries(spark: SparkSession, source: str, table: RawTable) -> DataFrame:
    """Read the incremental records delivered after a raw table's initial load."""
    return read_table(spark, source, table.deliveries)


def read_table_stream(
    spark: SparkSession, source: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's directory as a file stream, processing the oldest files first."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(table_path(source, name), recursiveFileLookup=True)
