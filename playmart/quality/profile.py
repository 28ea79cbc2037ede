"""Profile raw columns to find data quality issues that the declared checks miss."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, length, lit, struct

from playmart.functions.clock import parse_timestamp_sql
from playmart.operators.rows import explode_variants
from playmart.sources.schemas import RawTable


def profile_columns(raw_df: DataFrame, table: RawTable) -> DataFrame:
    """Compute each raw column's null, empty and padded counts and maximum length in one scan.

    ``too_wide`` counts values that exceed the declared width, and ``unreadable`` counts unparseable
    timestamps that become null in staging. Each is null for columns where it does not apply.
    """
    columns = table.columns
    metrics = (_column_metrics(column, table).alias(column) for column in columns)
    unpivoted = explode_variants(
        {"column_name": column, "measures": col(column)} for column in columns
    )
    return (
        raw_df.agg(*metrics)
        .select(unpivoted)
        .select(lit(table.name).alias("relation"), "column_name", "measures.*")
    )


def _column_metrics(column: str, table: RawTable) -> Column:
    value, width = col(column), table.widths[column]
    too_wide_count = unparseable_count = lit(None).cast("bigint")
    if width is not None:
        too_wide_count = count_if(length(value) > width)
    if column in table.times:
        unparseable_count = count(value) - count(expr(parse_timestamp_sql(column)))
    return struct(
        count("*").alias("row_count"),
        count_if(value.isNull()).alias("nulls"),
        count_if(value == "").alias("empty"),
        count_if(value.startswith(" ") | value.endswith(" ")).alias("padded"),
        F.max(length(value)).alias("longest"),
        too_wide_count.alias("too_wide"),
        unparseable_count.alias("unreadable"),
    )
