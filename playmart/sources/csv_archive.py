"""Restore CSV exports from an archive table that stores one row per line."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, row_number, substring_index, xxhash64

from playmart.sources.csv_files import read_lines

LINES_PER_PART = 100_000


def restore_files(
    archive_df: DataFrame, output_dir: str, lines_per_part: int = LINES_PER_PART
) -> DataFrame:
    """Write archived lines to CSV files in a new ``output_dir`` and read them back.

    Large files are split into parts so that no single task sorts and writes an entire file. The
    returned lines keep the IDs, file names and line numbers recorded in the archive.
    """
    part_no = floor(col("line_no") / lines_per_part)
    # Archived file names are untrusted data, so hash them instead of using them in a path.
    part_key = F.hex(xxhash64("source_table", "file_name", part_no))
    window = Window.partitionBy("part").orderBy("line_no", "line_id")
    parts_df = archive_df.withColumn("part", part_key).withColumn(
        "position", row_number().over(window)
    )
    writer = (
        parts_df.sortWithinPartitions("part", "position").select("part", "line").write
    )
    writer.partitionBy("part").option("maxRecordsPerFile", 0).text(
        output_dir, lineSep="\n"
    )

    restored_df = read_lines(archive_df.sparkSession, output_dir).select(
        substring_index("source_table", "=", -1).alias("part"),
        col("line_no").alias("position"),
        "line",
    )
    return restored_df.join(parts_df.drop("line"), ["part", "position"]).select(
        *archive_df.columns
    )
