"""Data quality check types. Each check returns its failures and passes if there are none.

Null values pass every check except :class:`NotNull`.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import KW_ONLY, dataclass
from enum import Enum
from functools import reduce
from operator import or_
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    lit,
    when,
    zeroifnull,
)

from playmart.operators.joins import lookup, union_all
from playmart.operators.overlaps import find_overlapping_pairs
from playmart.operators.rows import explode_variants
from playmart.operators.sieve import Sieve, should_prefilter
from playmart.storage.tables import TableStore

RelationReader = Callable[[str], DataFrame]


class Severity(Enum):
    """Whether a failed check blocks downstream models or is only reported."""

    ERROR = "error"
    WARN = "warn"


@dataclass(frozen=True)
class Check(ABC):
    """A validation rule for one column. ``stored_as`` optionally names a table for its failures.

    If ``severity`` is not set, the check inherits the build's severity.
    """

    column: str
    _: KW_ONLY
    severity: Severity | None = None
    name: ClassVar[str]
    stored_as: ClassVar[str | None] = None

    @property
    def parents(self) -> Sequence[str]:
        """The other relations that the check reads."""
        return ()

    @abstractmethod
    def failures(self, df: DataFrame, read: RelationReader) -> DataFrame:
        """Return one row per failure. ``read`` loads other relations by name."""

    def count(self, df: DataFrame, read: RelationReader) -> DataFrame:
        """Return a single row with the failure count in a ``failures`` column."""
        return _count_failure_rows(self.failures(df, read))


class RowCheck(Check):
    """A row-level check. Rows are evaluated independently, so these checks can share one scan."""

    @abstractmethod
    def violated(self) -> Column:
        """Return a predicate that is true for violating rows, and false or null otherwise."""

    def tally(self) -> Column:
        """Return an aggregate expression that counts failures."""
        return count_if(self.violated())

    def failures(self, df: DataFrame, read: RelationReader) -> DataFrame:
        return df.filter(self.violated())


class NotNull(RowCheck):
    """Reports one failure per row where the column is null."""

    name = "not_null"

    def violated(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class AcceptedRange(RowCheck):
    """Reports one failure per out-of-range row. Both bounds are optional."""

    minimum: float | None = None
    maximum: float | None = None
    inclusive: bool = True
    name = "accepted_range"

    def violated(self) -> Column:
        value = col(self.column)
        low = lit(self.minimum)
        high = lit(self.maximum)
        if self.inclusive:
            return (value < low) | (value > high)
        return (value <= low) | (value >= high)


@dataclass(frozen=True)
class AcceptedValues(RowCheck):
    """Reports one failure per distinct value not in ``values``, regardless of its row count."""

    values: Sequence[str]
    name = "accepted_values"

    def violated(self) -> Column:
        return ~col(self.column).isin(*self.values)

    def tally(self) -> Column:
        return count_distinct(when(self.violated(), col(self.column)))

    def failures(self, df: DataFrame, read: RelationReader) -> DataFrame:
        return _value_counts(df.filter(self.violated()), self.column)


@dataclass(frozen=True, kw_only=True)
class PrefilteredCheck(Check):
    """A check that prefilters large relations. Pass ``row_count`` to avoid counting the rows."""

    row_count: int | None = None


class Unique(PrefilteredCheck):
    """Reports one failure per duplicated value.

    For large relations, only values with a duplicate hash are shuffled and compared.
    """

    name = "unique"

    def failures(self, df: DataFrame, read: RelationReader) -> DataFrame:
        if should_prefilter(df.count() if self.row_count is None else self.row_count):
            df = df.filter(Sieve.of_repeats(df, [self.column]).passes(self.column))
        return _value_counts(df, self.column).filter(col("n_records") > 1)


@dataclass(frozen=True)
class Relationship(Check):
    """A referential integrity check that reports one failure per row with no match in ``parent``.

    ``field`` is the parent's key column and defaults to ``column``.
    """

    parent: str
    field: str | None = None
    name = "relationships"

    @property
    def parents(self) -> Sequence[str]:
        return (self.parent,)

    def failures(self, df: DataFrame, read: RelationReader) -> DataFrame:
        child_df = df.filter(col(self.column).isNotNull())
        return lookup(child_df, self._known(read).distinct(), [self.column], "anti")

    def count(self, df: DataFrame, read: RelationReader) -> DataFrame:
        # Aggregating the union of both sides shuffles each key once and avoids a join.
        parent_keys_df = self._known(read).withColumn("_known", lit(True))
        orphans_df = (
            union_all([df.select(self.column), parent_keys_df])
            .filter(col(self.column).isNotNull())
            .groupBy(self.column)
            .agg(F.count("*").alias("_rows"), F.count("_known").alias("_parents"))
            .filter("_parents = 0")
        )
        return orphans_df.agg(zeroifnull(F.sum("_rows")).alias("failures"))

    def _known(self, read: RelationReader) -> DataFrame:
        return read(self.parent).select(
            col(self.field or self.column).alias(self.column)
        )


class NoOverlap(PrefilteredCheck):
    """Reports one failure per pair of overlapping raw sessions with the same ``column`` value.

    The check runs on source data, so timestamps are compared as raw strings. Sessions that only
    share an endpoint do not overlap.
    """

    name = "no_overlap"
    stored_as = "sessions_no_overlap"

    def failures(self, df: DataFrame, read: RelationReader) -> DataFrame:
        pairs_df = find_overlapping_pairs(
            df,
            self.column,
            "session_id",
            "session_start",
            "session_end",
            self.row_count,
        )
        return pairs_df.select(
            self.column,
            col("first.name").alias("session_id_1"),
            col("second.name").alias("session_id_2"),
            col("first.start").alias("s1_start"),
            col("first.end").alias("s1_end"),
            col("second.start").alias("s2_start"),
            col("second.end").alias("s2_end"),
        )


def any_violated(checks: Sequence[RowCheck]) -> Column:
    """Return a predicate that is true for rows that violate at least one check."""
    return reduce(or_, (check.violated() for check in checks), lit(False))


def store_failures(
    read: RelationReader, relation: str, check: Check, store: TableStore
) -> DataFrame:
    """Overwrite the check's failures table and return its contents."""
    table = check.stored_as or f"{check.name}_{relation}_{check.column}"
    return store.save(table, check.failures(read(relation), read))


def count_failures(
    read: RelationReader,
    relation: str,
    checks: Sequence[Check],
    store: TableStore | None = None,
    store_all: bool = False,
) -> DataFrame:
    """Return one row per check: ``relation``, ``check_name``, ``column_name`` and ``failures``.

    If ``store`` is given, checks that set ``stored_as`` write their failures to it; with
    ``store_all``, every check does. The remaining row-level checks share a single scan.
    """
    df = read(relation)
    count_dfs, row_checks = [], []
    for check in checks:
        if store is not None and (store_all or check.stored_as):
            failures_df = store_failures(read, relation, check, store)
            count_dfs.append(
                _count_failure_rows(failures_df).withColumns(_labels(relation, check))
            )
        elif isinstance(check, RowCheck):
            row_checks.append(check)
        else:
            count_dfs.append(
                check.count(df, read).withColumns(_labels(relation, check))
            )
    if row_checks:
        count_dfs.append(_count_row_check_failures(df, relation, row_checks))
    return union_all(count_dfs).select(
        "relation", "check_name", "column_name", "failures"
    )


def _count_row_check_failures(
    df: DataFrame, relation: str, checks: Sequence[RowCheck]
) -> DataFrame:
    failure_counts = array(*(check.tally() for check in checks)).alias("tallies")
    results = explode_variants(
        _labels(relation, check) | {"failures": col("tallies")[index]}
        for index, check in enumerate(checks)
    )
    return df.filter(any_violated(checks)).agg(failure_counts).select(results)


def _labels(relation: str, check: Check) -> dict[str, Column]:
    return {
        "relation": lit(relation),
        "check_name": lit(check.name),
        "column_name": lit(check.column),
    }


def _count_failure_rows(failures_df: DataFrame) -> DataFrame:
    return failures_df.agg(F.count("*").alias("failures"))


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    non_null_df = df.filter(col(column).isNotNull())
    return non_null_df.groupBy(column).agg(F.count("*").alias("n_records"))
