"""Load CSV exports into the raw tables and report the status of every line.

Spark's CSV reader repairs malformed quoting, drops blank lines and does not expose line numbers, so
lines are read as text and validated strictly instead. Multiline records are not supported.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    create_map,
    element_at,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    url_decode,
    when,
    zip_with,
)

from playmart.operators.joins import lookup, null_safe_anti_join
from playmart.sources.landing import LandingZone
from playmart.sources.parquet import read_table
from playmart.sources.schemas import LOADED_FILES, RAW_TABLES, REJECTED_LINES, RawTable
from playmart.storage.scratch import materialize

LOADED = "loaded"
HEADER = "header"

_FILE_KEYS = ["source_table", "file_name"]
_GLOB_CHARACTER = re.compile(r"[\\{}\[\]*?]")

# A field is either fully quoted, with inner quotes doubled, or contains no quotes or commas.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'


def load_folder(spark: SparkSession, input_dir: str, target: str) -> DataFrame:
    """Load new files under ``input_dir/<raw table>/`` without opening previously loaded ones.

    See :func:`load_lines` for what is written and returned.
    """
    listing_df = spark.read.format("binaryFile").load(
        input_dir, recursiveFileLookup=True
    )
    files_df = listing_df.select("path", *_parse_file_url("_metadata.file_path"))
    # Safe to collect: the driver already holds the full file listing to plan the scan.
    new_files = _exclude_loaded_files(files_df, target).collect()
    paths = [_GLOB_CHARACTER.sub(r"\\\g<0>", file.path) for file in new_files]
    return load_lines(read_lines(spark, paths), target)


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read text lines with their ``source_table`` (parent directory), file name and ``line_no``.

    Large files are read in blocks by multiple tasks. Each task numbers its own lines, and the
    cumulative line counts of the blocks convert those IDs to line numbers within the file.
    """
    block_keys = ["path", "block_start"]
    text_df = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    # The generated IDs are nondeterministic, so materialize the lines before using them twice.
    lines_df = materialize(
        text_df.select(
            col("_metadata.file_path").alias("path"),
            col("_metadata.file_block_start").alias("block_start"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line"),
        )
    )
    running_count = F.sum(count("*")).over(
        Window.partitionBy("path").orderBy("block_start")
    )
    line_offset = (running_count - F.max("serial")).alias("shift")
    blocks_df = lines_df.groupBy(*block_keys).agg(line_offset, *_parse_file_url("path"))
    line_no = (col("serial") + col("shift")).alias("line_no")
    return lookup(lines_df, materialize(blocks_df), block_keys, "inner").select(
        *_FILE_KEYS, line_no, "line"
    )


def load_lines(lines_df: DataFrame, target: str) -> DataFrame:
    """Append records from new files to the raw tables and quarantine invalid lines.

    The target can then be used as a warehouse source. Records, rejected lines and the list of
    loaded files are committed together, so rerunning after a crash is idempotent. Returns the new
    lines as classified by :func:`parse_lines`.
    """
    parsed_df = materialize(parse_lines(_exclude_loaded_files(lines_df, target)))
    status = col("status")
    outputs = {table.name: _extract_records(parsed_df, table) for table in RAW_TABLES}
    outputs[REJECTED_LINES] = parsed_df.filter(~status.isin(LOADED, HEADER)).select(
        *_FILE_KEYS, col("line_no").cast("bigint"), status.alias("reason"), "line"
    )
    outputs[LOADED_FILES] = parsed_df.groupBy(*_FILE_KEYS).agg(
        count("*").alias("lines"), count_if(status == LOADED).alias("records")
    )
    LandingZone(lines_df.sparkSession, target).add(outputs)
    return parsed_df


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add a ``status`` to each line, and parsed ``fields`` when the status is loaded.

    The status is the first match among unknown_table, header, blank, bad_quotes, bad_field_count,
    too_long and loaded. Unquoted empty fields become null, and whitespace is not trimmed.
    """
    table = col("source_table")
    record = col("record")
    fields = col("fields")
    widths = create_map(
        *(
            lit(item)
            for raw in RAW_TABLES
            for item in (raw.name, list(raw.widths.values()))
        )
    )[table]
    too_long = zip_with(fields, widths, lambda value, width: length(value) > width)
    status = (
        when(widths.isNull(), "unknown_table")
        .when(col("line_no") == 1, HEADER)
        .when(record == "", "blank")
        .when(concat_ws(",", "tokens") != record, "bad_quotes")
        .when(size(fields) != size(widths), "bad_field_count")
        .when(array_contains(too_long, True), "too_long")
        .otherwise(LOADED)
    )
    tokens = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1
    )
    line = col("line")
    line_without_cr = when(line.endswith("\r"), left(line, length(line) - 1))
    return (
        lines_df.withColumn("record", line_without_cr.otherwise(line))
        .withColumn("tokens", tokens)
        .withColumn("fields", transform("tokens", _parse_field))
        .withColumn("status", status)
        .withColumn("fields", when(col("status") == LOADED, fields))
        .drop("record", "tokens")
    )


def _parse_file_url(url_col: str) -> list[Column]:
    segments = split(url_decode(replace(url_col, lit("+"), lit("%2B"))), "/")
    table = element_at(segments, -2)
    file_name = element_at(segments, -1)
    return [table.alias("source_table"), file_name.alias("file_name")]


def _exclude_loaded_files(df: DataFrame, target: str) -> DataFrame:
    spark = df.sparkSession
    if LOADED_FILES not in LandingZone(spark, target):
        return df
    return null_safe_anti_join(df, read_table(spark, target, LOADED_FILES), _FILE_KEYS)


def _parse_field(token: Column) -> Column:
    inner = substring(token, 2, length(token) - 2)
    unquoted = replace(inner, lit('""'), lit('"'))
    return when(token.startswith('"'), unquoted).when(token != "", token)


def _extract_records(parsed_df: DataFrame, table: RawTable) -> DataFrame:
    valid_df = parsed_df.filter(
        (col("status") == LOADED) & (col("source_table") == table.name)
    )
    return valid_df.select(
        *(get("fields", i).alias(name) for i, name in enumerate(table.columns))
    )
