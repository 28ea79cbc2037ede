"""Replay static tables through a streaming job, for backfills and testing."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import floor, lit, rand

from playmart.concurrency import map_concurrently
from playmart.incremental.deliveries import compute_increment_cutoffs, is_loaded_by
from playmart.sources.parquet import read_table, table_path
from playmart.storage.files import Folder
from playmart.storage.writing import write_partitioned
from playmart.streaming.job import StreamJob


def replay(
    job_cls: type[StreamJob],
    spark: SparkSession,
    source: str,
    target: str,
    waves: int = 2,
) -> StreamJob:
    """Replay a job's source tables in ``waves`` batches, restarting the job between batches.

    Deliveries arrive in load order regardless of file order; other rows are batched at random.
    The target must be new. Returns the job, which can resume reading from ``<target>/inbox``.
    """
    input_dir = Folder(spark, f"{target}/inbox")
    tables = {name: read_table(spark, source, name) for name in job_cls.follows}
    batch_col = _assign_batch(tables.values(), waves)

    def write_batches(name: str) -> None:
        df = tables[name].withColumn("wave", batch_col)
        write_partitioned(df, input_dir.path(f"_waiting/{name}"), "wave")
        input_dir.make_subfolder(table_path(".", name))

    map_concurrently(spark, write_batches, tables)
    for index in range(waves):
        for name in tables:
            if f"wave={index}" in input_dir.names(f"_waiting/{name}"):
                input_dir.move(
                    f"_waiting/{name}/wave={index}", f"{table_path('.', name)}/{index}"
                )
        job_cls(spark, source, target).catch_up(input_dir.location)
    return job_cls(spark, source, target)


def _assign_batch(tables: Collection[DataFrame], num_batches: int) -> Column:
    if all("loaded_at" in df.columns for df in tables):
        after_cutoff_flags = (
            (~is_loaded_by(cutoff)).cast("int")
            for cutoff in compute_increment_cutoffs(tables, num_batches)
        )
        return sum(after_cutoff_flags, lit(0))
    return floor(rand(seed=0) * num_batches)
