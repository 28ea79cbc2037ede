"""Sweep-line aggregation of points within spans, avoiding a range join."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    desc,
    explode,
    length,
    lit,
    sequence,
    when,
)

from playmart.functions.clock import HOUR, microseconds, time_bucket
from playmart.operators.joins import lookup, union_all
from playmart.operators.rows import with_pushdown_barrier, explode_variants
from playmart.operators.running import RunningAggregate, with_running_aggregates
from playmart.storage.scratch import materialize


@dataclass(frozen=True)
class SpanSweep:
    """The aggregation strategy that ``SpanJoin`` uses for skewed keys.

    Spans must have non-null timestamps and ``start <= end``.
    """

    key: str
    at: str
    start: str
    end: str

    def tally(
        self,
        points: DataFrame,
        spans: DataFrame,
        labels: Sequence[str],
        sums: Sequence[str],
        maxima: Sequence[str],
    ) -> DataFrame:
        """Aggregate the points within each span.

        Returns ``first_at``, ``last_at`` and the ``sums`` per span and label. Any ``maxima`` are
        returned in separate rows.
        """
        point_aggs = materialize(
            with_pushdown_barrier(points, self.at)
            .dropna(subset=self.at)
            .groupBy(self.key, *labels, self.at)
            .agg(
                *(F.sum(name).alias(name) for name in sums),
                *(F.max(name).alias(name) for name in maxima),
            )
        )
        totals = self._totals(point_aggs.drop(*maxima), spans, labels, sums)
        return (
            union_all([totals, self._maxima(point_aggs, spans, maxima)])
            if maxima
            else totals
        )

    def _totals(
        self,
        point_aggs: DataFrame,
        spans: DataFrame,
        labels: Sequence[str],
        sums: Sequence[str],
    ) -> DataFrame:
        """Compute span totals as the running sum at the end minus the one before the start."""
        partition_cols = [self.key, *labels]
        side = col("_side")
        endpoints = explode_variants(
            [
                {self.at: col(self.start), "_side": -1},
                {self.at: col(self.end), "_side": 1},
            ]
        )
        boundaries = (
            spans.groupBy(*spans.columns)
            .agg(count("*").alias("_copies"))
            .transform(
                lookup,
                point_aggs.select(*partition_cols).distinct(),
                [self.key],
                "inner",
            )
            .select("*", endpoints)
        )
        point_time = when(side == 0, col(self.at))
        running_aggs = with_running_aggregates(
            union_all([boundaries, point_aggs.withColumn("_side", lit(0))]),
            partition_cols,
            order=[self.at, "_side"],
            chunk=time_bucket(self.at, HOUR),
            _previous=RunningAggregate(F.max, point_time),
            _next=RunningAggregate(F.min, point_time, backward=True),
            **{name: RunningAggregate(F.sum, name) for name in sums},
        )
        return (
            running_aggs.filter(side != 0)
            .groupBy(*spans.columns, *labels)
            .agg(
                F.min(when(side < 0, col("_next"))).alias("first_at"),
                F.max(when(side > 0, col("_previous"))).alias("last_at"),
                *(
                    F.sum(side * col("_copies") * col(name)).alias(name)
                    for name in sums
                ),
            )
            .filter(col("first_at") <= col(self.end))
        )

    def _maxima(
        self, point_aggs: DataFrame, spans: DataFrame, maxima: Sequence[str]
    ) -> DataFrame:
        """Compute partial maxima for each span from per-block prefix and suffix maxima.

        Each span is split into blocks whose size in microseconds is a power of 16 no longer than
        the span. It covers a suffix of its first block and a prefix of every other, so a running
        maximum in each direction suffices. Points are replicated once per block size in use.
        """
        length_us = microseconds(self.end) - microseconds(self.start)
        sized_df = spans.distinct().withColumn(
            "_bits", (length(F.hex(length_us)) - 1) * 4
        )
        is_suffix = col("_block") == _block(self.start)
        blocks = explode(sequence(_block(self.start), _block(self.end)))
        boundary_time = when(is_suffix, col(self.start)).otherwise(col(self.end))
        segments = sized_df.withColumn("_block", blocks).withColumn(
            self.at, boundary_time
        )
        block_points = (
            point_aggs.select(self.key, self.at, *maxima)
            .dropna("all", subset=list(maxima))
            .transform(
                lookup,
                sized_df.select(self.key, "_bits").distinct(),
                [self.key],
                "inner",
            )
            .withColumn("_block", _block(self.at))
        )
        block_window = Window.partitionBy(self.key, "_bits", "_block")
        suffix = block_window.orderBy(desc(self.at))
        prefix = block_window.orderBy(self.at)
        max_exprs = {
            name: when(is_suffix, F.max(name).over(suffix)).otherwise(
                F.max(name).over(prefix)
            )
            for name in maxima
        }
        return (
            union_all([segments, block_points])
            .withColumns(max_exprs)
            .dropna(subset=self.start)
            .dropna("all", subset=list(maxima))
            .select(*spans.columns, *maxima)
        )


def _block(ts_col: str) -> Column:
    return call_function("shiftright", microseconds(ts_col), col("_bits"))
