"""Helpers for selecting, replicating and exploding rows."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    explode,
    expr,
    inline,
    least,
    lit,
    sequence,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_REPEAT_BLOCK = 10_000


def nulls_last(*col_names: str) -> list[Column]:
    """Return ascending, nulls-last sort expressions for the given columns."""
    return [asc_nulls_last(name) for name in col_names]


def with_pushdown_barrier(rows: DataFrame, *col_names: str) -> DataFrame:
    """Block predicate pushdown on columns that are expensive to compute, leaving rows unchanged.

    Spark pushes a filter below a projection by inlining the projected expression in each condition.
    Passing each column through a single-row generator prevents that repeated evaluation.
    """
    for name in col_names:
        rows = rows.withColumn(name, expr(f"explode(array(`{name}`))"))
    return rows


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit before and after the shuffle, so a hot key shuffles ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).where(col("place") <= k)


def first_row_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group."""
    return top_k_per_group(rows, keys, order, 1).drop("place")


def explode_variants(variants: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator expression emitting one row per mapping of name to column or literal."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in variant.items()))
        for variant in variants
    ]
    return inline(array(*structs))


def repeat_rows(rows: DataFrame, times: str, spread: bool = True) -> DataFrame:
    """Replicate each row by the count in column ``times``, then drop that column.

    Copies are generated in blocks, so counts can be in the billions. ``spread`` repartitions the
    blocks across the cluster, which is unnecessary if the input is large and evenly partitioned.
    """
    count = col(times)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    offsets = sequence(lit(0), count - 1, lit(_REPEAT_BLOCK))
    block = sequence(lit(1), least(count - col("_offset"), lit(_REPEAT_BLOCK)))
    blocks = rows.where(count > 0).withColumn("_offset", explode(offsets))
    if spread:
        blocks = blocks.repartition(num_partitions, *rows.columns, "_offset")
    return blocks.withColumn("_copy", explode(block)).drop(times, "_offset", "_copy")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame for a small report or model, with a size known to the optimizer."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
