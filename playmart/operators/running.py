"""Running aggregates and previous-row lookups that scale to groups of any size."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, isnull, lit, struct

from playmart.functions import ColumnOrName, as_column
from playmart.functions.clock import HOUR, SECOND, duration, time_bucket
from playmart.operators.joins import union_all
from playmart.storage.scratch import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """The specification of a running aggregate.

    ``combine`` is ``F.sum``, ``F.min`` or ``F.max``. It aggregates ``value`` from the group's first
    row (or its last, if ``backward``) to the current row. ``exclusive`` omits the current row.
    """

    combine: Callable[[ColumnOrName], Column]
    value: ColumnOrName
    backward: bool = False
    exclusive: bool = False

    def directed(self, order: Sequence[ColumnOrName]) -> list[Column]:
        """Return sort expressions for ``order``: descending if ``backward``, else ascending."""
        return [desc(column) if self.backward else asc(column) for column in order]


def time_chunks(time_col: ColumnOrName) -> list[Column]:
    """Return hour and second buckets, for groups that may have any number of rows in one hour."""
    return [time_bucket(time_col, HOUR), time_bucket(time_col, SECOND)]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    chunk: Column | Sequence[Column],
    **measures: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per ``keys`` without sending a whole group to one task.

    ``chunk`` splits a group into consecutive ranges, such as hours, and must be non-decreasing in
    ``order``. Each chunk is its own window partition, seeded with an extra row that aggregates all
    preceding chunks. Only the per-chunk summaries are sorted across the group. Given several chunk
    levels, coarsest first, the summaries are themselves chunked recursively.
    ``df`` is read more than once, so materialize it first if it is expensive to compute.
    """
    *coarser, finest = [chunk] if isinstance(chunk, Column) else chunk
    outer_chunks = {f"_outer_{level}": column for level, column in enumerate(coarser)}
    chunk_col = f"_chunk_{len(coarser)}"
    values = {name: as_column(measure.value) for name, measure in measures.items()}
    chunked = df.withColumns({chunk_col: finest, "_opening": lit(False), **values})

    totals = chunked.withColumns(outer_chunks).groupBy(*keys, *outer_chunks, chunk_col)
    totals = totals.agg(
        *(measure.combine(name).alias(name) for name, measure in measures.items())
    )
    seed_measures = {
        name: replace(m, value=name, exclusive=True) for name, m in measures.items()
    }
    if outer_chunks:
        seeds = with_running_aggregates(
            totals, keys, [chunk_col], list(map(col, outer_chunks)), **seed_measures
        )
    else:
        seeds = totals.withColumns(
            _build_window_exprs(seed_measures, keys, [], [chunk_col])
        )
    seeds = seeds.select(*keys, chunk_col, *measures, lit(True).alias("_opening"))
    return (
        union_all([chunked, seeds])
        .withColumns(
            _build_window_exprs(measures, [*keys, chunk_col], [desc("_opening")], order)
        )
        .filter(~col("_opening"))
        .drop(chunk_col, "_opening")
    )


def find_consecutive_within_gap(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tie_break: Sequence[str],
    gap_seconds: int,
) -> DataFrame:
    """Return the rows that occur within ``gap_seconds`` of the previous row in their group.

    The previous row's timestamp and ``tie_break`` columns are added as ``previous_*``.
    Tie-break columns sort with nulls last.
    """
    tie_break_fields = (
        field
        for name in tie_break
        for field in (isnull(name).alias(f"no_{name}"), name)
    )
    sort_key = struct(time_col, *tie_break_fields)
    previous = RunningAggregate(F.max, sort_key, exclusive=True)
    return (
        with_running_aggregates(
            materialize(df), keys, [sort_key], time_chunks(time_col), _previous=previous
        )
        .withColumns(
            {
                f"previous_{name}": col("_previous")[name]
                for name in (time_col, *tie_break)
            }
        )
        .filter(col(time_col) <= col(f"previous_{time_col}") + duration(gap_seconds))
        .drop("_previous")
    )


def _build_window_exprs(
    measures: Mapping[str, RunningAggregate],
    partition_cols: Sequence[str],
    leading_order: Sequence[Column],
    order: Sequence[ColumnOrName],
) -> dict[str, Column]:
    """Build a window expression for each measure, aggregating the column of the same name."""
    exprs = {}
    for name, measure in measures.items():
        window = Window.partitionBy(*partition_cols).orderBy(
            *leading_order, *measure.directed(order)
        )
        running_window = window.rowsBetween(
            Window.unboundedPreceding, -1 if measure.exclusive else 0
        )
        exprs[name] = measure.combine(name).over(running_window)
    return exprs
