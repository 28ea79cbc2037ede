"""Tiled pairwise comparison within buckets of any size.

An oversized bucket is split into blocks, and each pair of blocks is a tile that any task can run.
Pairs are materialized only within a task, one tile matrix at a time. *Passive* members do not need
to be compared with each other, so the cost grows only linearly with their count.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from playmart.llm.arrays import run_offsets
from playmart.llm.tasks import Columns, map_batches, get_shuffle_partitions
from playmart.operators.joins import lookup

Tile = tuple[slice, slice]

_TILE_KEYS = ("bucket", "low", "high")


def assign_tiles(members_df: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each ``bucket, node, passive`` row to all of its tiles. The input is read twice."""
    n_active = count_if(~col("passive"))
    n_passive = count_if("passive")
    is_oversized = n_active + n_passive > block_rows
    sizes_df = members_df.groupBy("bucket").agg(
        ceil(n_active / block_rows).cast("int").alias("active_blocks"),
        when(is_oversized, ceil(n_passive / block_rows))
        .otherwise(0)
        .cast("int")
        .alias("more_blocks"),
        ((n_active > 0) & (n_active + n_passive > 1)).alias("has_pairs"),
    )
    active_blocks = col("active_blocks")
    passive_blocks = col("more_blocks")
    salt = F.hash("node")
    in_passive_block = col("passive") & (passive_blocks > 0)
    block = when(
        in_passive_block, active_blocks + pmod(salt, passive_blocks)
    ).otherwise(pmod(salt, active_blocks))
    partner_blocks = sequence(
        lit(0),
        when(in_passive_block, active_blocks).otherwise(active_blocks + passive_blocks)
        - 1,
    )
    return (
        lookup(members_df, sizes_df.filter("has_pairs"), ["bucket"], "inner")
        .select(
            *members_df.columns,
            block.alias("block"),
            explode(partner_blocks).alias("partner"),
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("partner")
    )


def map_tiles(
    df: DataFrame,
    compare: Callable[[pa.Table, Iterator[Tile]], Iterator[Columns]],
    ddl: str,
) -> DataFrame:
    """Apply ``compare`` to Arrow tables of complete tiles, passing two row slices per tile.

    Each row in the first slice should be compared with every later row in the second.
    """

    def process_partition(batches):
        for table, bounds in _iter_complete_tiles(batches):
            if results := list(compare(table, _iter_tile_slices(table, bounds))):
                yield [np.concatenate(column) for column in zip(*results)]

    partitioned_df = df.repartition(get_shuffle_partitions(df), *_TILE_KEYS)
    return map_batches(
        partitioned_df.sortWithinPartitions(*_TILE_KEYS, "block", "passive"),
        process_partition,
        ddl,
    )


def in_order(left: slice, right: slice) -> np.ndarray:
    """Return a boolean mask of the tile's pairs where the left row precedes the right row."""
    return np.arange(left.start, left.stop)[:, None] < np.arange(
        right.start, right.stop
    )


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    pending_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        bounds = run_offsets(*(table[name].to_numpy() for name in _TILE_KEYS))[:-1]
        pending_batches = table[bounds[-1] :].to_batches()
        if len(bounds) > 1:
            yield table[: bounds[-1]], bounds
    if pending_batches:
        table = pa.Table.from_batches(pending_batches)
        yield table, np.array([0, len(table)])


def _iter_tile_slices(table: pa.Table, bounds: np.ndarray) -> Iterator[Tile]:
    block, low, high, passive = (
        table[c].to_numpy() for c in ("block", "low", "high", "passive")
    )
    starts, stops = bounds[:-1], bounds[1:]
    left_stops = starts + np.add.reduceat(
        (block == low) & ~passive, starts, dtype=np.int64
    )
    right_starts = np.where(low[starts] == high[starts], starts, left_stops)
    left_slices = map(slice, starts.tolist(), left_stops.tolist())
    return zip(left_slices, map(slice, right_starts.tolist(), stops.tolist()))
