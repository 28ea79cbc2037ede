"""Joins and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join ``table`` to ``rows`` in a way that lets Spark split hot keys in ``rows``.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    A side that was just grouped or joined by the same keys is not reshuffled, so a hot key would
    stay in one task. Adding a seeded hash of the keys to the condition gives each join its own
    partitioning. Join keys must have the same types on both sides. Broadcasting is left to Spark's
    size checks.
    """
    right_keys = {key: f"_their_{key}" for key in keys}
    seed = lit(crc32(f"{how} {table.columns}".encode()))
    conditions = [F.hash(seed, *right_keys) == F.hash(seed, *right_keys.values())]
    for key, right_key in right_keys.items():
        left_col, right_col = col(key), col(right_key)
        conditions.append(
            left_col.eqNullSafe(right_col) if nulls_match else left_col == right_col
        )
    if where is not None:
        conditions.append(where)
    return rows.join(table.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def null_safe_semi_join(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys appear in ``keys_df``, using null-safe equality."""
    return lookup(
        rows, keys_df.select(*keys).distinct(), keys, "semi", nulls_match=True
    )


def null_safe_anti_join(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys do not appear in ``keys_df``, using null-safe equality."""
    return lookup(
        rows, keys_df.select(*keys).distinct(), keys, "anti", nulls_match=True
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
