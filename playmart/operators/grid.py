"""Time binning that turns a range join into an equi-join."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    when,
    zeroifnull,
)

from playmart.functions.clock import DAY, MINUTE, time_bucket
from playmart.operators.joins import lookup
from playmart.storage.scratch import materialize

SLOT_SECONDS = 15 * MINUTE

_SLOTS_PER_DAY = DAY // SLOT_SECONDS
_MIN_RANGE_DAYS = 32
_CELLS_PER_DOUBLING = 2


@dataclass(frozen=True)
class Grid:
    """Time bins (cells) per ``key``, where a point shares exactly one with any span containing it.

    Each day within ``reach`` days of ``middle`` is one cell. Beyond that, cells widen with
    distance, so an outlier session ending in 2099 adds only about twenty. Cells of the hot keys in
    ``crowded``, if any, are subdivided by time of day. These settings only affect performance.

    ``multiplies`` is true if multi-day spans are so common that binning may more than double the
    row count. ``spans`` is the number of spans the grid was fitted to.
    """

    key: str
    middle: int
    reach: int
    multiplies: bool
    crowded: DataFrame | None
    spans: int

    @classmethod
    def fit(
        cls, spans: DataFrame, key: str, start_col: str, end_col: str, crowd_limit: int
    ) -> "Grid":
        """Run one aggregation to find the spans' main date range and detect hot keys.

        A key is hot if over ``crowd_limit`` of its spans start on one day, or last several days.
        """
        day = when(_day(end_col) - _day(start_col) <= 1, _day(start_col)).alias("day")
        span_counts = spans.groupBy(key, day).agg(count("*").alias("spans"))
        quartiles, long_span_ratio, max_count, total_spans = span_counts.selectExpr(
            "coalesce(percentile_approx(day, array(0.25, 0.5, 0.75)), array(0, 0, 0))",
            "zeroifnull(sum(spans) FILTER (WHERE day IS NULL) / sum(spans))",
            "zeroifnull(max(spans))",
            "zeroifnull(sum(spans))",
        ).first()
        radius_days = max(2 * (quartiles[2] - quartiles[0]), _MIN_RANGE_DAYS)
        hot_keys = None
        if max_count > crowd_limit:
            hot_keys = materialize(
                span_counts.filter(col("spans") > crowd_limit).select(key).distinct()
            )
        return cls(
            key,
            quartiles[1],
            radius_days,
            long_span_ratio * radius_days > 1,
            hot_keys,
            total_spans,
        )

    @property
    def columns(self) -> list[str]:
        """The added columns that identify a cell within a key. They are never null."""
        return ["_day"] if self.crowded is None else ["_day", "_slot"]

    def place(self, points: DataFrame, time_col: str) -> DataFrame:
        """Assign each point to its cell."""
        binned = points.withColumn("_day", zeroifnull(self._cell(time_col)))
        if self.crowded is None:
            return binned
        slot = zeroifnull(when(col("_crowded"), _slot(time_col)))
        return self._flagged(binned).withColumn("_slot", slot).drop("_crowded")

    def cut(self, spans: DataFrame, start_col: str, end_col: str) -> DataFrame:
        """Explode each span into one row per cell in which it may contain a point."""
        cells = explode(sequence(self._cell(start_col), self._cell(end_col)))
        if self.crowded is None:
            return spans.withColumn("_day", cells)

        def can_clip_slots_at(time_col: str) -> Column:
            is_single_day_cell = F.abs(col("_day") - self.middle) <= self.reach
            return (_day(start_col) == _day(end_col)) | is_single_day_cell & (
                col("_day") == _day(time_col)
            )

        slots = sequence(
            when(can_clip_slots_at(start_col), _slot(start_col)).otherwise(0),
            when(can_clip_slots_at(end_col), _slot(end_col)).otherwise(
                _SLOTS_PER_DAY - 1
            ),
        )
        return (
            self._flagged(spans)
            .withColumn("_day", cells)
            .withColumn(
                "_slot", explode(when(col("_crowded"), slots).otherwise(lit([0])))
            )
            .drop("_crowded")
        )

    def _cell(self, time_col: str) -> Column:
        offset = f"({_day_sql(time_col)} - ({self.middle}))"
        extra_cells = (
            f"ceil({_CELLS_PER_DOUBLING} * log2(abs({offset}) / {self.reach}))"
        )
        log_offset = f"int(sign({offset}) * ({self.reach} + {extra_cells}))"
        return expr(
            f"{self.middle} + if(abs({offset}) <= {self.reach}, {offset}, {log_offset})"
        )

    def _flagged(self, df: DataFrame) -> DataFrame:
        return lookup(df, self.crowded.withColumn("_crowded", lit(True)), [self.key])


def _day_sql(time_col: str) -> str:
    return f"unix_date(date(`{time_col}`))"


def _day(time_col: str) -> Column:
    return expr(_day_sql(time_col))


def _slot(time_col: str) -> Column:
    return (time_bucket(time_col, SLOT_SECONDS) % _SLOTS_PER_DAY).cast("int")
