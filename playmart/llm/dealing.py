"""Hash-partition rows into pseudorandom groups of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from playmart.operators.joins import lookup
from playmart.storage.scratch import materialize


def deal(
    df: DataFrame, keys: Sequence[str], rows_per_group: int, seed: int = 0
) -> DataFrame:
    """Materialize ``df`` and return each row as a ``row`` struct with its ``draw`` and ``group``.

    Groups hold about ``rows_per_group`` rows. ``draw`` is a seeded hash of ``keys``, so it does not
    depend on input partitioning. The exception is hot keys with too many rows for one group, which
    are salted with the materialized row ID.
    """
    with_ids = df.select(
        struct("*").alias("row"),
        xxhash64(lit(seed), *keys).alias("key"),
        monotonically_increasing_id().alias("number"),
    )
    staged = materialize(with_ids)
    n_groups = max(1, -(-staged.count() // rows_per_group))
    hot_keys = materialize(
        staged.groupBy("key").count().filter(col("count") > rows_per_group)
    )
    row_hash = when(col("count").isNull(), col("key")).otherwise(
        xxhash64("key", "number")
    )
    return lookup(staged, hot_keys, ["key"]).select(
        "row", row_hash.alias("draw"), pmod(row_hash, lit(n_groups)).alias("group")
    )
