"""Incremental jobs that apply deliveries to the warehouse marts.

Each mart always matches a full refresh of the merged tables. An increment finds the keys that its
deliveries may affect, recomputes them with the full refresh logic, and publishes the result.
"""

from abc import abstractmethod
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playmart.concurrency import map_concurrently, run_concurrently
from playmart.incremental.job import IncrementalJob, Ledger
from playmart.incremental.merged import ChangeSet, MergedTable
from playmart.models import attribution, cohorts, core, daily
from playmart.models.attribution import EVENT_SESSION_JOIN, SESSION_SPAN_COLUMNS
from playmart.models.staging import (
    EVENTS,
    PLAYERS,
    SESSIONS,
    STAGING_MODELS,
    StagingModel,
)
from playmart.operators.joins import null_safe_semi_join, union_all, null_safe_anti_join
from playmart.plans.project import MODELS, MartInputs
from playmart.plans.warehouse import Warehouse
from playmart.storage.partitions import (
    PartitionedTable,
    by_day,
    collect_partition_labels,
    get_overlapping_partitions,
)
from playmart.storage.scratch import materialize
from playmart.storage.tables import Draft

_SESSION_TIME_COLUMNS = ("session_start_at", "session_end_at")


class MartJob(IncrementalJob):
    """Incrementally updates one mart in ``target``. Extra keyword arguments go to ``Warehouse``.

    The job starts from the output of an earlier full refresh, or builds the mart if there is none.
    A later full refresh rebuilds it from the raw tables, so the job then reapplies all deliveries.
    """

    keys: ClassVar[Sequence[str]]
    needs_payloads: ClassVar[bool] = False

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        target: str,
        as_of: datetime | None = None,
        **warehouse_kwargs: Any,
    ) -> None:
        super().__init__(spark, source, target)
        self.warehouse = Warehouse(spark, source, target, **warehouse_kwargs)
        self.store = self.warehouse.store
        self._as_of = as_of
        self._mart = MODELS[self.table]
        self._table = PartitionedTable(
            self.store, self.table, self.keys, self._mart.partition
        )

    @abstractmethod
    def _revise(self, *changes: ChangeSet) -> list[Draft]:
        """Write the mart updates, given one change set per upstream table."""

    def _first_state(self, inputs: MartInputs) -> list[Draft]:
        """Initialize any auxiliary state tables from the raw tables."""
        return []

    def _first_copy(
        self, staging: StagingModel, df: DataFrame, inputs: MartInputs
    ) -> list[Draft]:
        """Initialize the job's copy of an upstream table from its staged raw rows."""
        return self._merged(staging).begin(df)

    @property
    def _ledger(self) -> Ledger | None:
        return self._record.get("ledger")

    @property
    def _record(self) -> dict[str, Any]:
        return self.warehouse.built.get(self.table, {})

    def _commit(self, drafts: Sequence[Draft], ledger: Ledger) -> None:
        metadata = self._record | {"source": self.warehouse.source, "ledger": ledger}
        self.warehouse.publish(self._mart, *drafts, **metadata)

    def _build(self, *staged_dfs: DataFrame) -> list[Draft]:
        staging_by_name = {staging.name: staging for staging in STAGING_MODELS}
        inputs = MartInputs(
            lambda name: staging_by_name[name].read(self.spark, self.source), self._now
        )
        upstream_tables = zip(self.follows, map(self._needed, staged_dfs), strict=True)
        writes = [partial(self._first_state, inputs)]
        writes += [
            partial(self._first_copy, staging, df, inputs)
            for staging, df in upstream_tables
        ]
        if self._record.get("source") != self.warehouse.source:
            writes.append(partial(self._whole_mart, inputs))
        return [
            draft
            for drafts in run_concurrently(self.spark, *writes)
            for draft in drafts
        ]

    def _whole_mart(self, inputs: MartInputs) -> list[Draft]:
        df = self._mart.compute(inputs)
        with self._mart.writing(self.spark):
            return [self._table.replace(df, self._mart.arranged)]

    def _apply(
        self, new_deliveries: Mapping[StagingModel, DataFrame], ledger: Ledger
    ) -> list[Draft]:
        projected = {
            staging: self._needed(df) for staging, df in new_deliveries.items()
        }
        changes = map_concurrently(
            self.spark,
            lambda staging: self._merged(staging).merge(projected.get(staging)),
            self.follows,
        )
        return [
            *(draft for change in changes for draft in change.drafts),
            *self._revise(*changes),
        ]

    @property
    def _now(self) -> datetime:
        return self._as_of or datetime.now()

    def _merged(self, staging: StagingModel) -> MergedTable:
        return MergedTable(self.store, f"{self.table}.{staging.name}", staging)

    def _needed(self, df: DataFrame) -> DataFrame:
        return df if self.needs_payloads else df.drop("properties")

    def _replace_days(self, df: DataFrame, days: set[str]) -> Draft:
        is_affected = by_day("session_date").isin(sorted(days))
        return self._table.replace(
            self.result().filter(~is_affected).unionByName(df.filter(is_affected))
        )


class SessionFact(MartJob):
    """Updates the session fact, recomputing sessions that were delivered or have changed events."""

    follows = (SESSIONS, EVENTS)
    table = "fct_sessions"
    keys = ("session_id",)

    def _revise(self, sessions: ChangeSet, events: ChangeSet) -> list[Draft]:
        # Sessions with a null id never have events counted and are never replaced by a delivery.
        affected_sessions = _find_affected_sessions(sessions, events).dropna(
            subset="session_id"
        )
        players = PLAYERS.read(self.spark, self.source)
        updates = core.session_fact(
            players, affected_sessions, _tallies(affected_sessions, events)
        )
        return [self._table.upsert(updates, removed=sessions.outgoing)]


class EventFact(MartJob):
    """Updates the event fact, recomputing events that were delivered or fall in a changed session.

    Raw events with a unique id can be read back from the fact table, so the job copies only
    potential duplicates and delivered events.
    """

    follows = (SESSIONS, EVENTS)
    table = "fct_game_events"
    keys = ("event_id",)
    needs_payloads = True

    def _first_copy(
        self, staging: StagingModel, df: DataFrame, inputs: MartInputs
    ) -> list[Draft]:
        return self._merged(staging).begin(
            df, inputs.contested if staging is EVENTS else None
        )

    def _revise(self, sessions: ChangeSet, events: ChangeSet) -> list[Draft]:
        changed_sessions = materialize(sessions.versions.select(*SESSION_SPAN_COLUMNS))
        pruned_events = events.after.during(
            changed_sessions, *_SESSION_TIME_COLUMNS, self._table
        ).drop("properties")
        matched_events = EVENT_SESSION_JOIN.with_holders(
            pruned_events, changed_sessions
        ).filter("holders > 0")
        event_ids = materialize(
            union_all([matched_events, events.incoming]).select("event_id").distinct()
        )
        # Deduplication needs every row with a given id, regardless of its timestamp.
        copied_events, candidates = run_concurrently(
            self.spark,
            lambda: materialize(events.after.having(event_ids, "event_id")),
            lambda: events.before.candidates_in(self._table, event_ids, "event_id"),
        )
        published_events = materialize(
            null_safe_semi_join(candidates.sifted.rows, event_ids, self.keys)
        )
        fact_only_events = null_safe_anti_join(
            published_events.select(*copied_events.columns), copied_events, self.keys
        )
        affected_events = copied_events.unionByName(materialize(fact_only_events))
        players = PLAYERS.read(self.spark, self.source)
        updates = core.event_fact(
            players,
            _prune_session_partitions(affected_events, sessions),
            affected_events,
        )
        return [
            self._table.upsert(updates, removed=published_events, candidates=candidates)
        ]


class DailyActivePlayers(MartJob):
    """Updates the daily active players mart from stored totals per date and segment.

    For the affected players and dates, each increment subtracts the old contribution from the
    totals and adds the new one. Other players' sessions are not reaggregated.
    """

    follows = (PLAYERS, SESSIONS)
    table = "daily_active_players"
    keys = daily.DAILY_DIMENSIONS

    @property
    def _totals(self) -> PartitionedTable:
        return PartitionedTable(self.store, f"{self.table}.totals", self.keys)

    def _first_state(self, inputs: MartInputs) -> list[Draft]:
        return [
            self._totals.replace(daily.activity_totals(inputs.players, inputs.sessions))
        ]

    def _revise(self, players: ChangeSet, sessions: ChangeSet) -> list[Draft]:
        resegmented_players = _find_resegmented_players(players)
        days = _find_affected_days(resegmented_players, sessions, sessions.incoming)
        player_ids = _get_distinct_player_ids(resegmented_players, sessions.versions)

        def compute_totals(players: MergedTable, sessions: MergedTable) -> DataFrame:
            dfs = players.read(), sessions.starting_on(days)
            return daily.activity_totals(
                *(null_safe_semi_join(df, player_ids, ["player_id"]) for df in dfs)
            )

        before = compute_totals(players.before, sessions.before)
        after = compute_totals(players.after, sessions.after)
        totals_draft = self._totals.add(_compute_delta(after, before, self.keys))
        return [
            totals_draft,
            self._replace_days(
                daily.activity_report(self.store.preview(totals_draft)), days
            ),
        ]


class SessionFunnel(MartJob):
    """Updates the funnel mart and the per-session step flags it is aggregated from.

    As in the session fact, an increment joins events only to the affected sessions. It then
    reaggregates the stored flags for their dates and those of players who changed segment, because
    a distinct count of session ids is not additive across players.
    """

    follows = (PLAYERS, SESSIONS, EVENTS)
    table = "funnel_sessions"
    keys = daily.DAILY_DIMENSIONS

    @property
    def _flags(self) -> PartitionedTable:
        partition = by_day("session_start_at")
        return PartitionedTable(
            self.store, f"{self.table}.flags", ["session_id"], partition
        )

    def _first_state(self, inputs: MartInputs) -> list[Draft]:
        return [self._flags.replace(daily.step_flags(inputs.sessions, inputs.tallies))]

    def _revise(
        self, players: ChangeSet, sessions: ChangeSet, events: ChangeSet
    ) -> list[Draft]:
        affected_sessions = _find_affected_sessions(sessions, events)
        updated_flags = daily.step_flags(
            affected_sessions, _tallies(affected_sessions, events)
        )
        flags_draft = self._flags.upsert(updated_flags, removed=sessions.outgoing)
        days = _find_affected_days(
            _find_resegmented_players(players), sessions, affected_sessions
        )
        flags = self.store.after(flags_draft).read(flags_draft.table, days)
        return [
            flags_draft,
            self._replace_days(daily.session_funnel(players.after.read(), flags), days),
        ]


class PlayerDimension(MartJob):
    """Updates the player dimension, recomputing players affected by player or session deliveries.

    Recency changes daily for every player, so it is refreshed in all rows, as of ``as_of`` or now.
    """

    follows = (PLAYERS, SESSIONS)
    table = "dim_players"
    keys = ("player_id",)

    def _revise(self, players: ChangeSet, sessions: ChangeSet) -> list[Draft]:
        player_ids = _get_distinct_player_ids(players.incoming, sessions.versions)
        updates = core.player_lifetimes(
            *_filter_by_players(player_ids, players.after, sessions.after)
        )
        unchanged = null_safe_anti_join(
            self.result().select(*updates.columns), player_ids, self.keys
        )
        return [
            self._table.replace(
                core.with_recency(unchanged.unionByName(updates), self._now)
            )
        ]


class Retention(MartJob):
    """Updates the retention mart from stored daily active player counts per cohort.

    Each load touches nearly every cohort, so cohorts are not recomputed. Instead, an increment
    subtracts the affected players' old contribution from the counts and adds the new one.
    """

    follows = (PLAYERS, SESSIONS)
    table = "retention"
    keys = ("cohort_date", *daily.SEGMENT, "days_since_cohort")

    @property
    def _counts(self) -> PartitionedTable:
        return PartitionedTable(self.store, f"{self.table}.counts", self.keys)

    def _first_state(self, inputs: MartInputs) -> list[Draft]:
        return [
            self._counts.replace(
                cohorts.cohort_daily_counts(inputs.players, inputs.sessions)
            )
        ]

    def _revise(self, players: ChangeSet, sessions: ChangeSet) -> list[Draft]:
        player_ids = _get_distinct_player_ids(players.incoming, sessions.versions)
        before = cohorts.cohort_daily_counts(
            *_filter_by_players(player_ids, players.before, sessions.before)
        )
        after = cohorts.cohort_daily_counts(
            *_filter_by_players(player_ids, players.after, sessions.after)
        )
        counts_draft = self._counts.add(_compute_delta(after, before, self.keys))
        active_days = self.store.preview(counts_draft).filter("active_players > 0")
        return [
            counts_draft,
            self._table.replace(cohorts.retention_from_first_active_day(active_days)),
        ]


def _get_distinct_player_ids(*dfs: DataFrame) -> DataFrame:
    return materialize(union_all(df.select("player_id") for df in dfs).distinct())


def _filter_by_players(player_ids: DataFrame, *tables: MergedTable) -> list[DataFrame]:
    return [table.having(player_ids, "player_id") for table in tables]


def _prune_session_partitions(events: DataFrame, sessions: ChangeSet) -> DataFrame:
    """Read the current sessions, skipping partitions that cannot match any of the events."""
    return sessions.after.read(
        get_overlapping_partitions(collect_partition_labels(events, by_day("event_at")))
    )


def _find_affected_sessions(sessions: ChangeSet, events: ChangeSet) -> DataFrame:
    """Return all current rows for session ids that were delivered, or gained or lost an event."""
    changed_events = materialize(events.versions.select("player_id", "event_at"))
    matched_sessions = EVENT_SESSION_JOIN.tally(
        changed_events, _prune_session_partitions(changed_events, sessions)
    )
    session_ids = materialize(
        union_all([sessions.incoming, matched_sessions]).select("session_id").distinct()
    )
    return materialize(sessions.after.having(session_ids, "session_id"))


def _tallies(sessions: DataFrame, events: ChangeSet) -> DataFrame:
    return attribution.aggregate_session_events(
        sessions, events.after.during(sessions, *_SESSION_TIME_COLUMNS)
    )


def _find_affected_days(
    resegmented_players: DataFrame, sessions: ChangeSet, changed_sessions: DataFrame
) -> set[str]:
    """Return the start dates of sessions that changed, were replaced or moved to a new segment."""
    days = collect_partition_labels(
        changed_sessions.unionByName(sessions.outgoing), by_day("session_start_at")
    )
    return days | sessions.after.days_of(resegmented_players, "player_id")


def _find_resegmented_players(players: ChangeSet) -> DataFrame:
    """Return players whose incoming and outgoing row counts differ in any segment."""
    group_keys = ["player_id", *daily.SEGMENT]
    counts = (
        df.groupBy(*group_keys).count() for df in (players.incoming, players.outgoing)
    )
    net_counts = (
        _compute_delta(*counts, group_keys)
        .groupBy(*group_keys)
        .agg(F.sum("count").alias("balance"))
    )
    return materialize(net_counts.filter("balance != 0"))


def _compute_delta(
    after: DataFrame, before: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose measures, summed by ``keys``, equal ``after`` minus ``before``."""
    negated_measures = {name: -col(name) for name in before.columns if name not in keys}
    return after.unionByName(before.withColumns(negated_measures))
