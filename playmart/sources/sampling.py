"""Deterministic player-level sampling of source data for development builds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, shiftrightunsigned, xxhash64

from playmart.concurrency import map_concurrently
from playmart.operators.joins import union_all
from playmart.sources.parquet import read_raw, table_path
from playmart.sources.schemas import (
    RAW_EVENTS,
    RAW_PLAYERS,
    RAW_SESSIONS,
    RAW_TABLES,
    RawTable,
)

DEFAULT_FRACTION = 0.1
DEFAULT_SEED = 1

_SAMPLE_HASH_BITS = 53


def is_sampled(fraction: float, seed: int) -> Column:
    """Return a predicate that is true for rows whose player is in the sample.

    Membership depends only on the player ID, fraction and seed. It is consistent across tables
    without a join and stable as data is added, and a smaller fraction yields a subset.
    """
    player_hash = shiftrightunsigned(
        xxhash64(lit(seed), "player_id"), 64 - _SAMPLE_HASH_BITS
    )
    return col("player_id").isNotNull() & (
        player_hash < round(fraction * 2**_SAMPLE_HASH_BITS)
    )


def write_sample(
    spark: SparkSession,
    source: str,
    target: str,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> None:
    """Copy all raw rows for the sampled players to a new directory that can be used as a source."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must be between 0 and 1, not {fraction}")

    def write_table_sample(table: RawTable) -> None:
        sampled_df = read_raw(spark, source, table).filter(is_sampled(fraction, seed))
        sampled_df.write.parquet(table_path(target, table.name))

    map_concurrently(spark, write_table_sample, RAW_TABLES)


def count_rows_per_player(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows per player ID in each of a source's raw tables."""
    tables = {
        "player_rows": RAW_PLAYERS,
        "session_rows": RAW_SESSIONS,
        "event_rows": RAW_EVENTS,
    }
    player_ids_df = union_all(
        read_raw(spark, source, table).select(
            "player_id", lit(name).alias("counted_in")
        )
        for name, table in tables.items()
    )
    return player_ids_df.groupBy("player_id").agg(
        *(count_if(col("counted_in") == name).alias(name) for name in tables)
    )
