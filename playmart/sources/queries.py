"""Built-in queries that load or copy raw data into a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from playmart.sources import csv_archive, csv_files, sampling
from playmart.sources.parquet import read_table
from playmart.sources.schemas import CSV_ARCHIVE
from playmart.storage.scratch import new_scratch_path


def load_raw_csv(spark: SparkSession, source: str) -> DataFrame:
    """Restore and load the archived CSV exports, and return the status of each line.

    No line is silently dropped: each is a header, a loaded record, or rejected with a reason.
    """
    archive_df = read_table(spark, source, CSV_ARCHIVE)
    lines_df = csv_archive.restore_files(archive_df, new_scratch_path(spark, "exports"))
    parsed_df = csv_files.load_lines(lines_df, new_scratch_path(spark, "raw"))
    return parsed_df.select("line_id", "source_table", "status", "fields")


def player_sample(spark: SparkSession, source: str) -> DataFrame:
    """Copy all rows for a 10% sample of players and return the row counts per player.

    Sampling by player keeps joins and funnels meaningful in a small development dataset.
    """
    target = new_scratch_path(spark, "sample")
    sampling.write_sample(spark, source, target)
    return sampling.count_rows_per_player(spark, target)
