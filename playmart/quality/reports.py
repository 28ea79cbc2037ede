"""Report failure counts and failing rows for the declared checks across relations."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit

from playmart.functions.identity import fingerprint
from playmart.operators.joins import union_all
from playmart.operators.rows import explode_variants
from playmart.quality.checks import (
    AcceptedRange,
    AcceptedValues,
    NotNull,
    RelationReader,
    Relationship,
    RowCheck,
    Unique,
    any_violated,
    count_failures,
)
from playmart.quality.suites import get_checks_by_type, get_column_checks


def failure_counts(read: RelationReader, relations: Iterable[str]) -> DataFrame:
    """Return the failure count of every column check on the relations, including zero counts."""
    return union_all(
        count_failures(read, name, get_column_checks(name)) for name in relations
    )


def find_missing_values(read: RelationReader, relations: Iterable[str]) -> DataFrame:
    """Return one row per null in a required column, with the row and player IDs for tracing."""
    return union_all(
        _find_violations(read, name, NotNull, "string").select(
            "relation", "column_name", _row_id(name), "player_id"
        )
        for name in relations
    )


def find_out_of_range_values(
    read: RelationReader, relations: Iterable[str]
) -> DataFrame:
    """Return one row per out-of-range value, with its column name and row ID."""
    return union_all(
        _find_violations(read, name, AcceptedRange, "double").select(
            "relation", "column_name", _row_id(name), "value"
        )
        for name in relations
    )


def find_unaccepted_values(read: RelationReader, relations: Iterable[str]) -> DataFrame:
    """Return each distinct value outside its column's accepted values, with its row count."""
    grain = ("relation", "column_name", "value")
    violation_dfs = (
        _find_violations(read, name, AcceptedValues, "string").select(*grain)
        for name in relations
    )
    return union_all(violation_dfs).groupBy(*grain).agg(count("*").alias("n_records"))


def repeated_ids(read: RelationReader, relations: Iterable[str]) -> DataFrame:
    """Return duplicate IDs with row and variant counts. A single variant means exact duplicates."""
    fingerprint_dfs = []
    for name in relations:
        df = read(name)
        fingerprint_dfs.append(
            df.select(
                lit(name).alias("relation"),
                _row_id(name).alias("id_value"),
                fingerprint(df.columns).alias("fingerprint"),
            )
        )
    return (
        union_all(fingerprint_dfs)
        .filter(col("id_value").isNotNull())
        .groupBy("relation", "id_value")
        .agg(
            count("*").alias("n_records"),
            count_distinct("fingerprint").alias("n_variants"),
        )
        .filter(col("n_records") > 1)
    )


def find_orphan_rows(read: RelationReader, relations: Iterable[str]) -> DataFrame:
    """Return rows whose foreign key has no match in the parent relation."""
    return union_all(
        check.failures(read(name), read).select(
            lit(name).alias("relation"), _row_id(name), check.column
        )
        for name in relations
        for check in get_checks_by_type(name, Relationship)
    )


def build_check_variants(
    checks: Sequence[RowCheck], value_type: str
) -> list[Mapping[str, object]]:
    """Build each check's result columns for :func:`~playmart.operators.rows.explode_variants`."""
    return [
        {
            "check_name": check.name,
            "column_name": check.column,
            "value": col(check.column).cast(value_type),
            "violated": check.violated(),
        }
        for check in checks
    ]


def _row_id(relation: str) -> Column:
    (unique_check,) = get_checks_by_type(relation, Unique)
    return col(unique_check.column).alias("row_id")


def _find_violations(
    read: RelationReader, relation: str, check_type: type[RowCheck], value_type: str
) -> DataFrame:
    """Return each row once per ``check_type`` check that it violates, using a single scan."""
    checks = get_checks_by_type(relation, check_type)
    return (
        read(relation)
        .filter(any_violated(checks))
        .select(
            "*",
            lit(relation).alias("relation"),
            explode_variants(build_check_variants(checks, value_type)),
        )
        .filter("violated")
    )
