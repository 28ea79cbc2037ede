"""Dealing groups of dated rows to tasks of even, bounded size that each hold few days."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

# The most rows that a task should sort, and the fewest that are worth a task of their own.
MOST_ROWS = 250_000
_MIN_ROWS = 2_000

_NULL_DATE_SENTINEL = 2**31 - 1


@dataclass(frozen=True, eq=False)
class DayRanges:
    """The days of some rows laid end to end, and cut into a range for each of the ``tasks``.

    ``stretch`` is where a row's day begins among the ``total`` rows, and its size. Rows that agree
    in ``group`` stay together, unless they are too many for a task and are cut into ``shares``.
    """

    group: Sequence[str]
    total: int
    tasks: int
    stretch: Column
    shares: Column

    @classmethod
    def fit(cls, groups: DataFrame, date: str, keys: Sequence[str]) -> "DayRanges":
        """Run one aggregation, which collects a row per day and the few oversized groups.

        ``groups`` has a row for each date and keys, with the ``count`` of the rows to be dealt.
        """
        day = f"coalesce(unix_date(`{date}`), {_NULL_DATE_SENTINEL})"
        name = xxhash64(date, *keys)
        days = groups.groupBy(expr(day).alias("day")).agg(
            F.sum("count").alias("size"),
            F.max("count").alias("largest"),
            collect_list(when(col("count") > MOST_ROWS, name)).alias("oversized"),
        )
        # A map is searched from its start, so the busiest days go first.
        days = sorted(days.collect(), key=lambda d: (-d.size, d.day))
        *starts, total = accumulate((d.size for d in days), initial=0)
        entries = [
            f"{d.day}, array({start}L, {d.size}L)" for d, start in zip(days, starts)
        ]
        known = f"map({', '.join(entries)})[{day}]" if days else "NULL"
        stretch = expr(f"coalesce({known}, array(0L, 1L))")

        is_oversized = name.isin([group for d in days for group in d.oversized])
        largest = max((d.largest for d in days), default=0)
        shares = when(is_oversized, largest // MOST_ROWS + 1).otherwise(1)
        cores = groups.sparkSession.sparkContext.defaultParallelism
        tasks = max(total // MOST_ROWS + 1, min(total // _MIN_ROWS, cores))
        return cls([date, *keys], max(total, 1), tasks, stretch, shares)

    @property
    def columns(self) -> list[str]:
        """The columns that name a share of a group in dealt rows. The hash makes sorting cheap."""
        return ["_hash", "_day_range", *self.group, "_share"]

    def in_one_share(self, rows: DataFrame) -> DataFrame:
        """Each row in one share of its group."""
        share = when(
            self.shares > 1, pmod(F.hash(*rows.columns), self.shares)
        ).otherwise(0)
        return rows.withColumn("_share", share)

    def in_every_share(self, rows: DataFrame) -> DataFrame:
        """Each row once for every share of its group."""
        return rows.withColumn("_share", explode(sequence(lit(0), self.shares - 1)))

    def deal(self, rows: DataFrame, alike: Sequence[str] = ()) -> DataFrame:
        """Shuffle rows that have their share. A window by ``columns`` needs no further shuffle.

        A shuffle compresses a few rows at a time, so each task first sorts its rows by the columns
        in which many are ``alike``. These go last, where their lengths shift no other column.
        """
        name = xxhash64(*self.group, "_share")
        place = self.stretch[0] + pmod(name, self.stretch[1])
        if alike:
            rows = rows.select(*rows.drop(*alike).columns, *alike).sortWithinPartitions(
                *alike
            )
        return (
            rows.withColumn("_day_range", (place * self.tasks / self.total).cast("int"))
            .repartitionById(self.tasks, "_day_range")
            .withColumn("_hash", name)
        )
