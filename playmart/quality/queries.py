"""Predefined queries that run the declared data quality checks."""

import logging

from pyspark.sql import DataFrame, SparkSession

from playmart.models.core import player_dimension
from playmart.models.staging import EVENTS, PLAYERS, SESSIONS, STAGING_MODELS
from playmart.operators.joins import union_all
from playmart.period import AS_OF
from playmart.plans.project import select_models
from playmart.plans.scratch import build_scratch_warehouse
from playmart.quality import freshness, profile, quarantine, reports
from playmart.quality.checks import RelationReader, store_failures
from playmart.quality.suites import SESSION_OVERLAP
from playmart.sources.parquet import read_raw
from playmart.sources.schemas import RAW_SESSIONS, RAW_TABLES
from playmart.storage.scratch import create_scratch_store

_LOG = logging.getLogger(__name__)

_RAW_TABLES_BY_NAME = {table.name: table for table in RAW_TABLES}
_STAGING_MODELS_BY_NAME = {staging.name: staging for staging in STAGING_MODELS}


def source_checks(spark: SparkSession, source: str) -> DataFrame:
    """Return failure counts for the checks on the raw tables.

    Failures here originate in the game client or the loader.
    """
    return reports.failure_counts(
        _make_relation_reader(spark, source), _RAW_TABLES_BY_NAME
    )


def source_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile each raw column for data quality issues that no declared check covers.

    Use the results to decide which checks to add.
    """
    return union_all(
        profile.profile_columns(read_raw(spark, source, t), t) for t in RAW_TABLES
    )


def source_freshness(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each raw table has recent rows at roughly the usual volume.

    A stalled feed would pass every other check.
    """
    time_columns = {
        PLAYERS: "first_seen_at",
        SESSIONS: "session_start_at",
        EVENTS: "event_at",
    }
    timestamp_dfs = {
        model.name: model.read(spark, source).select(column)
        for model, column in time_columns.items()
    }
    return freshness.compute_freshness(timestamp_dfs, AS_OF)


def staging_checks(spark: SparkSession, source: str) -> DataFrame:
    """Return failure counts for the checks on the staging models.

    These failures remain after cleaning and will propagate to the marts.
    """
    return reports.failure_counts(
        _make_relation_reader(spark, source), _STAGING_MODELS_BY_NAME
    )


def core_mart_checks(spark: SparkSession, source: str) -> DataFrame:
    """Return failure counts for the checks on the player dimension and both fact tables.

    These checks catch broken primary and foreign keys before analysts join on them.
    """
    return _run_mart_checks(spark, source, "core")


def analytics_mart_checks(spark: SparkSession, source: str) -> DataFrame:
    """Return failure counts for the checks on the daily-active, funnel and retention marts.

    These checks catch invalid metrics before they reach a dashboard.
    """
    return _run_mart_checks(spark, source, "analytics")


def sessions_no_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Store and return each player's overlapping session pairs. Any pair fails the check.

    Overlapping sessions cause events and playtime to be double-counted.
    """
    read = _make_relation_reader(spark, source)
    pairs_df = store_failures(
        read, RAW_SESSIONS.name, SESSION_OVERLAP, create_scratch_store(spark, "checks")
    )
    if not pairs_df.isEmpty():
        _LOG.warning(
            "check %s failed: some sessions overlap", SESSION_OVERLAP.stored_as
        )
    return pairs_df


def failing_rows_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Return staged rows with a null in a required column.

    Use their IDs to find the source records that need fixing.
    """
    return reports.find_missing_values(
        _make_relation_reader(spark, source), _STAGING_MODELS_BY_NAME
    )


def failing_rows_unique(spark: SparkSession, source: str) -> DataFrame:
    """Return duplicate IDs in the raw tables, from both exact duplicates and conflicting rows.

    Exact duplicates can be dropped; conflicts have to be resolved.
    """
    return reports.repeated_ids(
        _make_relation_reader(spark, source), _RAW_TABLES_BY_NAME
    )


def failing_rows_accepted_values(spark: SparkSession, source: str) -> DataFrame:
    """Return codes outside their column's accepted values, before and after staging.

    Comparing the two layers distinguishes case mismatches from unknown codes.
    """
    return reports.find_unaccepted_values(
        _make_relation_reader(spark, source),
        [*_RAW_TABLES_BY_NAME, *_STAGING_MODELS_BY_NAME],
    )


def failing_rows_relationships(spark: SparkSession, source: str) -> DataFrame:
    """Return raw sessions and events whose player is missing from the player table.

    Reports group these orphan rows under null dimension values.
    """
    return reports.find_orphan_rows(
        _make_relation_reader(spark, source), _RAW_TABLES_BY_NAME
    )


def failing_rows_accepted_range(spark: SparkSession, source: str) -> DataFrame:
    """Return negative measures in the staged sessions and the player dimension.

    These usually indicate clock skew.
    """
    sessions_df = SESSIONS.read(spark, source)
    relations = {
        SESSIONS.name: sessions_df,
        "dim_players": player_dimension(
            PLAYERS.read(spark, source), sessions_df, AS_OF
        ),
    }
    return reports.find_out_of_range_values(relations.__getitem__, relations)


def source_quarantine(spark: SparkSession, source: str) -> DataFrame:
    """Split the staged rows into clean and quarantine tables, and count them by outcome.

    Intended for consumers who prioritize validity over completeness.
    """
    store = create_scratch_store(spark, "quarantine")
    quarantine.quarantine(source, store)
    return quarantine.outcome_counts(store)


def _make_relation_reader(spark: SparkSession, source: str) -> RelationReader:
    def read(name: str) -> DataFrame:
        if name in _RAW_TABLES_BY_NAME:
            return read_raw(spark, source, _RAW_TABLES_BY_NAME[name])
        return _STAGING_MODELS_BY_NAME[name].read(spark, source)

    return read


def _run_mart_checks(spark: SparkSession, source: str, layer: str) -> DataFrame:
    warehouse = build_scratch_warehouse(spark, source, [layer])
    return reports.failure_counts(
        warehouse.read, [mart.name for mart in select_models([layer])]
    )
