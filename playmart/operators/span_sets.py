"""Interval operations: merging overlaps, deduplicating covered time and matching funnel steps."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    greatest,
    last,
    least,
    lit,
    sequence,
    size,
    struct,
    when,
)

from playmart.functions.clock import HOUR, duration, time_bucket, time_bucket_start
from playmart.operators.joins import union_all


@dataclass(frozen=True)
class SpanSet:
    """Operations on time spans from ``start`` to ``end``, grouped by ``keys``.

    Spans must have non-null timestamps, ``start <= end`` and a bounded length. Each is exploded
    into one row per time bucket (cell) of ``cell_seconds`` that it touches, so that a window sorts
    a single bucket rather than all rows for a key.
    """

    keys: Sequence[str]
    start: str
    end: str
    cell_seconds: int = HOUR

    def chain(
        self, spans: DataFrame, sums: Sequence[str], gap_seconds: int = 0
    ) -> DataFrame:
        """Merge spans at most ``gap_seconds`` apart, summing the ``sums`` columns.

        This sorts each key's spans in a single task, so the input should already be reduced to a
        few rows per key and bucket. Use :meth:`merge` for arbitrary input.
        """
        return self._chain(spans, self.keys, sums, gap_seconds)

    def merge(self, spans: DataFrame, sums: Sequence[str]) -> DataFrame:
        """Merge overlapping or adjacent spans into disjoint ones, summing the ``sums`` columns.

        Spans are merged within each bucket first. At most two results per bucket cross its
        boundaries, and only those are then merged across buckets.
        """
        bucket = col("_cell")
        starts_in_bucket = self._cell(self.start) == bucket
        metrics = {name: when(starts_in_bucket, col(name)) for name in sums}
        merged = self._chain(
            self._pieces(spans).withColumns(metrics), [*self.keys, "_cell"], sums
        )
        within_bucket = starts_in_bucket & (self._cell(self.end) == bucket)
        merged = merged.withColumn("_alone", when(within_bucket, col(self.start)))
        return self._chain(merged, [*self.keys, "_alone"], sums).drop("_alone")

    def new_time(self, spans: DataFrame) -> DataFrame:
        """Split spans by bucket and find the part of each segment that no earlier span covers.

        Adds ``cell_start``; ``new_from`` and ``new_until``, a half-open, possibly empty interval;
        and ``first_in_cell``, true if earlier spans cover none of the bucket. The intervals for a
        key are disjoint, and together they cover exactly the same time as its spans.
        """
        bucket = col("_cell")
        bucket_start = time_bucket_start(bucket, self.cell_seconds)
        segment_end = least(self.end, time_bucket_start(bucket + 1, self.cell_seconds))
        prev_max_end = col("_reach")
        columns = {
            "cell_start": bucket_start,
            "new_from": least(
                greatest(self.start, bucket_start, prev_max_end), segment_end
            ),
            "new_until": segment_end,
            "first_in_cell": prev_max_end.isNull() | (prev_max_end <= bucket_start),
        }
        segments = self._pieces(spans).withColumn(
            "_reach", self._reach([*self.keys, "_cell"])
        )
        return segments.withColumns(columns).drop("_cell", "_reach")

    def follow_steps(
        self,
        spans: DataFrame,
        points: DataFrame,
        ts_col: str,
        step_col: str,
        num_steps: int,
    ) -> DataFrame:
        """Add ``reached_at`` to distinct spans: the timestamps of funnel steps reached in order.

        ``step_col`` holds each point's step, from 1 to ``num_steps``. A step is reached at the
        span's earliest matching point at or after the previous step. For each span segment, the
        funnel path within its bucket is computed for every possible entry step. The paths are then
        concatenated in bucket order, which avoids joining spans to points.
        """
        starts = self._pieces(spans).withColumns(
            {ts_col: col(self.start), step_col: lit(0)}
        )
        events = (
            points.select(*self.keys, ts_col, step_col)
            .dropna(subset=[ts_col, step_col])
            .distinct()
        )
        timeline = union_all([starts, events.withColumn("_cell", self._cell(ts_col))])
        reverse_window = (
            Window.partitionBy(*self.keys, "_cell")
            .orderBy(desc(ts_col), desc(step_col))
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        empty_path = array().cast("array<timestamp_ntz>")
        paths = [empty_path]
        for step in range(num_steps, 0, -1):
            path = when(col(step_col) == step, array_prepend(paths[0], col(ts_col)))
            next_path = coalesce(
                last(path, ignorenulls=True).over(reverse_window), empty_path
            )
            timeline = timeline.withColumn(f"_walk_{step}", next_path)
            paths.insert(0, col(f"_walk_{step}"))

        segments = array_sort(
            collect_list(struct("_cell", array(*paths).alias("walks")))
        )
        full_path = aggregate(
            segments,
            empty_path,
            lambda acc, segment: concat(acc, segment["walks"][size(acc)]),
        )
        return (
            timeline.filter(col(step_col) == 0)
            .groupBy(*spans.columns)
            .agg(full_path.alias("reached_at"))
            .withColumn(
                "reached_at", F.filter("reached_at", lambda ts: ts <= col(self.end))
            )
        )

    def _cell(self, ts_col: str) -> Column:
        return time_bucket(ts_col, self.cell_seconds)

    def _pieces(self, spans: DataFrame) -> DataFrame:
        buckets = sequence(self._cell(self.start), self._cell(self.end))
        return spans.withColumn("_cell", explode(buckets))

    def _reach(self, group_cols: Sequence[str]) -> Column:
        """Return the maximum end time of the preceding spans in the group."""
        window = Window.partitionBy(*group_cols).orderBy(self.start)
        return F.max(self.end).over(window.rowsBetween(Window.unboundedPreceding, -1))

    def _chain(
        self,
        spans: DataFrame,
        group_cols: Sequence[str],
        sums: Sequence[str],
        gap_seconds: int = 0,
    ) -> DataFrame:
        within_gap = col(self.start) <= self._reach(group_cols) + duration(gap_seconds)
        window = Window.partitionBy(*group_cols).orderBy(self.start)
        return (
            spans.withColumn("_opens", when(within_gap, 0).otherwise(1))
            .withColumn("_chain", F.sum("_opens").over(window))
            .groupBy(*group_cols, "_chain")
            .agg(
                F.min(self.start).alias(self.start),
                F.max(self.end).alias(self.end),
                *(F.sum(name).alias(name) for name in sums),
            )
            .drop("_chain")
        )
