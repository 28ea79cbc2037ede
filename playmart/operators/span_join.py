"""Range joins between timestamps (points) and closed intervals (spans) with the same key.

Joining on the key alone compares all of a key's points with all of its spans in one task. These
joins also use the cells of a :class:`~playmart.operators.grid.Grid`, so a hot key is partitioned by
time and each point is compared only with the spans that overlap its cell.

When a key's spans overlap heavily, the number of pairs grows quadratically. Only ``all_pairs``
generates them in that case; the other methods compute their results without doing so.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    last,
    lead,
    lit,
    struct,
    when,
)

from playmart.functions.clock import date_of, next_microsecond
from playmart.operators.day_ranges import DayRanges
from playmart.operators.grid import Grid
from playmart.operators.joins import lookup, union_all
from playmart.operators.rows import with_pushdown_barrier, explode_variants, nulls_last
from playmart.operators.sieve import Sieve, should_prefilter
from playmart.operators.span_sweep import SpanSweep
from playmart.storage.scratch import materialize


@dataclass(frozen=True)
class SpanJoin:
    """A range join between points (``key``, ``at``) and spans (``key``, ``start``, ``end``).

    Null keys, null timestamps and spans that end before they start never match. The key must be the
    only column name shared by both sides. ``crowd_limit``, the hot key threshold, only affects
    performance.
    """

    key: str
    at: str
    start: str
    end: str
    crowd_limit: int = 256
    grid: Grid | None = None

    def fitted_to(self, spans: DataFrame) -> "SpanJoin":
        """Return a copy of this join with a fitted grid, for reuse on similar spans."""
        return replace(self, grid=self._grid(spans))

    def all_pairs(self, points: DataFrame, spans: DataFrame) -> DataFrame:
        """Inner join each point to every span that contains it."""
        return self._pairs(self._grid(spans), points, spans)

    def first_span(
        self, points: DataFrame, spans: DataFrame, tie_break: Sequence[str] = ()
    ) -> DataFrame:
        """Left join each point to the earliest-starting span that contains it.

        Ties are resolved by ``tie_break`` (ascending, nulls last), then by earliest end. Spans are
        trimmed to remove overlap with earlier ones, so each point matches at most one.
        """
        grid = self._grid(spans)
        trimmed_spans = self._claims(grid, spans, tie_break)
        in_span = col(self.at).between(col("_from"), col(self.end))
        return self._meet(grid, points, trimmed_spans, in_span, "left").drop("_from")

    def first_span_of_few(
        self, points: DataFrame, spans: DataFrame, tie_break: Sequence[str] = ()
    ) -> DataFrame:
        """Like :meth:`first_span`, but optimized for far fewer points than spans.

        With many spans, a Bloom filter prunes single-day spans before the shuffle if their key has
        no point on that date. ``points`` is then read several times, so materialize it first if it
        is expensive to compute.
        """
        fitted_join = self.fitted_to(spans)
        if should_prefilter(fitted_join.grid.spans):
            bloom_filter = Sieve.of(
                points.withColumn("_date", date_of(self.at)), [self.key, "_date"]
            )
            start_date = date_of(self.start)
            end_date = date_of(self.end)
            spans = self._proper(spans).filter(
                (start_date < end_date) | bloom_filter.passes(self.key, start_date)
            )
        return fitted_join.first_span(points, spans, tie_break)

    def first_span_and_owner(
        self,
        points: DataFrame,
        spans: DataFrame,
        owners: DataFrame,
        tie_break: Sequence[str] = (),
        alike: Sequence[str] = (),
    ) -> DataFrame:
        """Like :meth:`first_span`, adding the columns of ``owners``, which has one row per key.

        Spans and owners are unioned with the points and forward-filled, at the cost of an extra
        scan of the points' keys and timestamps. Wide point rows are then shuffled only once, into
        date ranges, and can be written by day without repartitioning. They are presorted by the
        ``alike`` columns, which should have many repeated values; this only affects shuffle size.
        """
        grid = self._grid(spans)
        cell_keys = [self.key, *grid.columns]
        group_keys = ["_date", *cell_keys]
        binned = grid.place(with_pushdown_barrier(points, self.at), self.at)
        binned = binned.withColumn("_date", date_of(self.at))
        group_counts = binned.groupBy(*group_keys).count()
        if should_prefilter(grid.spans):
            # The partitioner and the marker rows both need the groups; small inputs recompute them.
            group_counts = materialize(group_counts)
        partitioner = DayRanges.fit(group_counts, "_date", cell_keys)

        span_struct = struct(*spans.drop(self.key).columns).alias("_claim")
        owner_struct = struct(*owners.drop(self.key).columns).alias("_owner")
        point_groups = group_counts.select(*group_keys)
        trimmed_spans = self._claims(grid, spans, tie_break)
        trimmed_spans = trimmed_spans.select(
            *cell_keys, col("_from").alias(self.at), span_struct
        )
        groups_with_owner = lookup(
            point_groups, owners.select(self.key, owner_struct), [self.key]
        )
        markers = groups_with_owner.join(trimmed_spans, cell_keys, "left").withColumn(
            "_point", lit(False)
        )
        binned = binned.withColumn("_point", lit(True))
        salted = union_all(
            [partitioner.in_one_share(binned), partitioner.in_every_share(markers)]
        )
        partitioned = partitioner.deal(salted, alike)

        window = Window.partitionBy(*partitioner.columns).orderBy(self.at, "_point")
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        fill_exprs = {
            "_claim": last("_claim", ignorenulls=True).over(running_window),
            "_owner": last("_owner", ignorenulls=True).over(full_window),
        }
        containing_span = when(col(self.at) <= col("_claim")[self.end], col("_claim"))
        return (
            partitioned.withColumns(fill_exprs)
            .filter("_point")
            .withColumn("_claim", containing_span)
            .select(*points.columns, "_claim.*", "_owner.*")
        )

    def with_holders(self, points: DataFrame, spans: DataFrame) -> DataFrame:
        """Add ``holders``, the number of distinct span rows that contain each point.

        A running sum over starts and ends splits time into segments where that count is constant.
        """
        grid = self._grid(spans)
        cell_keys = [self.key, *grid.columns]
        boundaries = explode_variants(
            [
                {"_from": col(self.start), "_change": 1},
                {"_from": next_microsecond(self.end), "_change": -1},
            ]
        )
        window = Window.partitionBy(*cell_keys).orderBy("_from")
        segments = (
            self._pieces(grid, spans.distinct())
            .select(*cell_keys, boundaries)
            .select(
                *cell_keys,
                "_from",
                lead("_from").over(window).alias("_before"),
                F.sum("_change").over(window).alias("holders"),
            )
            .filter("holders > 0 AND _from < _before")
        )
        in_segment = (col("_from") <= col(self.at)) & (col(self.at) < col("_before"))
        joined = self._meet(grid, points, segments, in_segment, "left")
        return joined.drop("_from", "_before").fillna(0, ["holders"])

    def tally(
        self,
        points: DataFrame,
        spans: DataFrame,
        labels: Sequence[str] = (),
        sums: Sequence[str] = (),
        maxima: Sequence[str] = (),
    ) -> DataFrame:
        """Aggregate the points in each span, grouped by the low-cardinality ``labels`` columns.

        Returns the span's columns, the labels, ``points``, ``first_at``, ``last_at``, the total of
        each ``sums`` column and the maximum of each ``maxima`` column regardless of label. Rows are
        partial aggregates, to be combined with sum, min and max at the grain the caller needs.
        Duplicate spans each count their points, and spans with no points are omitted.
        """
        grid = self._grid(spans)
        sums = ["points", *sums]
        points = points.withColumn("points", lit(1).cast("bigint"))
        sides = (points.select(self.key, self.at, *labels, *sums, *maxima), spans)
        hot_key_results = []
        if grid.crowded is not None:
            sweep = SpanSweep(self.key, self.at, self.start, self.end)
            hot_points, hot_spans = (
                lookup(side, grid.crowded, [self.key], "semi") for side in sides
            )
            hot_key_results.append(
                sweep.tally(hot_points, self._proper(hot_spans), labels, sums, maxima)
            )
            sides = (lookup(side, grid.crowded, [self.key], "anti") for side in sides)
        pairs = self._pairs(replace(grid, crowded=None), *sides).select(
            *spans.columns,
            *labels,
            col(self.at).alias("first_at"),
            col(self.at).alias("last_at"),
            *sums,
            *maxima,
        )
        return union_all([pairs, *hot_key_results])

    def _proper(self, spans: DataFrame) -> DataFrame:
        is_valid = isnotnull(self.key) & (col(self.start) <= col(self.end))
        return with_pushdown_barrier(spans, self.start, self.end).filter(is_valid)

    def _grid(self, spans: DataFrame) -> Grid:
        if self.grid is not None:
            return self.grid
        return Grid.fit(
            self._proper(spans), self.key, self.start, self.end, self.crowd_limit
        )

    def _pieces(self, grid: Grid, spans: DataFrame) -> DataFrame:
        return grid.cut(self._proper(spans), self.start, self.end)

    def _claims(
        self, grid: Grid, spans: DataFrame, tie_break: Sequence[str]
    ) -> DataFrame:
        """Bin the spans and add ``_from``, the first instant not covered by an earlier span."""
        preceding = (
            Window.partitionBy(self.key, *grid.columns)
            .orderBy(*nulls_last(self.start, *tie_break, self.end))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            self._pieces(grid, spans if grid.crowded is None else spans.distinct())
            .withColumn(
                "_from",
                greatest(self.start, next_microsecond(F.max(self.end).over(preceding))),
            )
            .filter(col("_from") <= col(self.end))
        )

    def _meet(
        self,
        grid: Grid,
        points: DataFrame,
        binned_spans: DataFrame,
        where: Column,
        how: str,
    ) -> DataFrame:
        cell_keys = [self.key, *grid.columns]
        binned_points = grid.place(with_pushdown_barrier(points, self.at), self.at)
        return lookup(binned_points, binned_spans, cell_keys, how, where=where).drop(
            *grid.columns
        )

    def _pairs(self, grid: Grid, points: DataFrame, spans: DataFrame) -> DataFrame:
        in_span = col(self.at).between(col(self.start), col(self.end))
        binned_spans = self._pieces(grid, spans)
        if grid.multiplies:
            # Spark's size estimate ignores the explode, so it might broadcast far too much data.
            binned_spans = binned_spans.hint("merge")
        return self._meet(grid, points, binned_spans, in_span, "inner")
