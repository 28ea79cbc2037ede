"""Split staged rows into clean tables that pass every staging check and quarantine tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when, xxhash64

from playmart.concurrency import map_concurrently
from playmart.functions.identity import fingerprint
from playmart.models.staging import (
    EVENTS,
    PLAYERS,
    SESSIONS,
    STAGING_MODELS,
    StagingModel,
)
from playmart.operators.joins import lookup, union_all
from playmart.operators.rows import with_pushdown_barrier
from playmart.operators.sieve import Sieve
from playmart.quality.checks import NotNull, RowCheck, any_violated
from playmart.quality.reports import failure_counts
from playmart.quality.suites import get_checks_by_type
from playmart.sources.parquet import read_raw
from playmart.storage.scratch import materialize
from playmart.storage.tables import Draft, TableStore

CLEAN = "clean"


class CleanValidationError(RuntimeError):
    """Raised when the cleaned tables fail a staging check and are not published."""


def quarantine_table_name(staging: StagingModel) -> str:
    """Return the name of the table that holds a staging model's rejected rows."""
    return f"{staging.name}_quarantine"


def quarantine(source: str, store: TableStore) -> None:
    """Overwrite the three clean tables, named after the staging models, and their quarantines.

    Each rejected row keeps its ``raw`` values and ``origin``, and gets the first matching
    ``outcome``: null_value, bad_value, conflicting_id (another valid row has the same ID but
    different values), copy (an exact duplicate; one row is kept) or unknown_player (no matching
    clean player). Nothing is published unless the clean tables pass all staging checks.
    """
    clean_players, rejected_players = _write_clean_and_rejected(
        source, store, PLAYERS, players=None
    )
    players_df = store.preview(clean_players)
    child_drafts = map_concurrently(
        store.spark,
        lambda staging: _write_clean_and_rejected(source, store, staging, players_df),
        [SESSIONS, EVENTS],
    )
    drafts = [
        clean_players,
        rejected_players,
        *(draft for pair in child_drafts for draft in pair),
    ]

    draft_dfs = {draft.table: store.preview(draft) for draft in drafts}
    counts_df = failure_counts(
        draft_dfs.__getitem__, [staging.name for staging in STAGING_MODELS]
    )
    if failed_checks := counts_df.filter(col("failures") > 0).collect():
        raise CleanValidationError(
            f"checks fail on the cleaned tables: {failed_checks}"
        )
    store.commit(*drafts)


def outcome_counts(store: TableStore) -> DataFrame:
    """Count the stored rows by staging model and outcome."""
    outcomes = []
    for staging in STAGING_MODELS:
        relation = lit(staging.name).alias("relation")
        outcomes.append(
            store.read(staging.name).select(relation, lit(CLEAN).alias("outcome"))
        )
        outcomes.append(
            store.read(quarantine_table_name(staging)).select(relation, "outcome")
        )
    return (
        union_all(outcomes)
        .groupBy("relation", "outcome")
        .agg(count("*").alias("row_count"))
    )


def _write_clean_and_rejected(
    source: str, store: TableStore, staging: StagingModel, players: DataFrame | None
) -> list[Draft]:
    """Write a model's clean and rejected rows as drafts. ``players`` holds the clean players."""
    raw_df = read_raw(store.spark, source, staging.raw)
    columns = staging.stage(raw_df).columns
    lineage_df = raw_df.select(
        "*",
        struct("*").alias("raw"),
        struct("_metadata.file_path", "_metadata.row_index").alias("origin"),
    )
    df = _with_outcome(
        staging.stage(lineage_df, keep=("raw", "origin")), staging, columns, players
    )
    is_clean = col("outcome") == CLEAN
    columns_by_table = {
        staging.name: columns,
        quarantine_table_name(staging): ["raw", "origin", "outcome"],
    }
    route = when(is_clean, staging.name).otherwise(quarantine_table_name(staging))
    output_columns = {
        name: when(col("route") == table, col(name))
        for table, names in columns_by_table.items()
        for name in names
    }
    routed_df = (
        df.withColumn("route", route)
        .withColumns(output_columns)
        .select("route", *output_columns)
    )
    return store.split(routed_df, col("route"), columns_by_table)


def _with_outcome(
    df: DataFrame, staging: StagingModel, columns: list[str], players: DataFrame | None
) -> DataFrame:
    """Add an ``outcome`` column that marks each row as clean or gives its rejection reason.

    Rows with the same ID are compared by fingerprint. Full rows are shuffled only if their ID may
    be duplicated or orphaned.
    """
    id_column = staging.raw.id_column
    violation = when(
        any_violated(get_checks_by_type(staging.name, NotNull)), "null_value"
    ).when(any_violated(get_checks_by_type(staging.name, RowCheck)), "bad_value")
    df = with_pushdown_barrier(df.withColumn("flaw", violation), "flaw")
    # It does not matter which exact duplicate is kept, as long as the choice is deterministic.
    tiebreaker = xxhash64("origin")
    valid_df = df.filter("flaw IS NULL").select(
        col(id_column).alias("id"),
        "player_id",
        fingerprint(columns).alias("fingerprint"),
        tiebreaker.alias("position"),
    )
    if players is None:
        valid_df = valid_df.withColumn("known", lit(True))
    else:
        valid_df = lookup(
            valid_df, players.selectExpr("player_id", "true AS known"), ["player_id"]
        )
    id_stats_df = valid_df.groupBy(col("id").alias(id_column)).agg(
        (count("*") > 1).alias("repeated"),
        (F.min("fingerprint") != F.max("fingerprint")).alias("conflicting"),
        F.min("position").alias("first_position"),
        (count("known") > 0).alias("known"),
    )
    flagged_ids_df = materialize(id_stats_df.filter(col("repeated") | ~col("known")))
    outcome = (
        when(col("conflicting"), "conflicting_id")
        .when(tiebreaker != col("first_position"), "copy")
        .when(~col("known"), "unknown_player")
        .otherwise(CLEAN)
    )
    is_candidate = Sieve.of(flagged_ids_df, [id_column]).passes(id_column)
    annotated_df = union_all(
        [
            df.filter(~is_candidate),
            lookup(df.filter(is_candidate), flagged_ids_df, [id_column]),
        ]
    )
    return annotated_df.withColumn("outcome", coalesce("flaw", outcome))
