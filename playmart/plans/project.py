"""Warehouse model definitions: their dependencies, transformations and target schemas."""

from collections.abc import Callable, Iterable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property
from threading import Lock
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_first

from playmart.models import attribution, cohorts, core, daily
from playmart.models.staging import (
    EVENTS,
    PLAYERS,
    SESSIONS,
    STAGING_MODELS,
    StagingModel,
)
from playmart.operators.rows import nulls_last
from playmart.operators.sieve import Sieve, Sifted
from playmart.operators.span_join import SpanJoin
from playmart.plans.kept import ResultCache
from playmart.storage.partitions import by_day
from playmart.storage.scratch import create_scratch_store
from playmart.storage.writing import limit_scan_partition_size


@dataclass(frozen=True)
class MartInputs:
    """Shared inputs for building marts. ``read`` returns a staging view by name.

    Marts built concurrently share one span join grid and, with ``store_tallies``, one materialized
    set of session event counts. Those counts and the candidate duplicate events are stored in the
    ``kept`` cache if provided, or in scratch storage otherwise.
    """

    read: Callable[[str], DataFrame]
    as_of: datetime
    store_tallies: bool = False
    kept: ResultCache | None = None
    _fitting: Lock = field(default_factory=Lock)
    _tallying: Lock = field(default_factory=Lock)
    _sifting: Lock = field(default_factory=Lock)

    @cached_property
    def players(self) -> DataFrame:
        """The staged players."""
        return self.read(PLAYERS.name)

    @cached_property
    def sessions(self) -> DataFrame:
        """The staged sessions."""
        return self.read(SESSIONS.name)

    @cached_property
    def events(self) -> DataFrame:
        """The staged events."""
        return self.read(EVENTS.name)

    @property
    def join(self) -> SpanJoin:
        """The event-to-session range join, tuned for these sessions."""
        with self._fitting:
            return self._join

    @property
    def tallies(self) -> DataFrame:
        """Event counts per session and event name."""
        with self._tallying:
            return self._tallies

    @property
    def has_kept_tallies(self) -> bool:
        """Whether event counts are already cached for the current sessions and events."""
        return self.kept is not None and self.kept.has(
            "tallies", [self.sessions, self.events]
        )

    @property
    def contested(self) -> Sifted:
        """The events whose ``event_id`` may be duplicated."""
        with self._sifting:
            return self._contested

    @cached_property
    def _contested(self) -> Sifted:
        events, cache = self.events, self.kept
        if cache is None:
            return core.contested_events(events)
        filter_words = cache.get(
            "repeated_ids", [events], lambda: core.repeated_ids(events).words
        )
        matches = Sieve.of_words(filter_words).sift(events, "event_id")
        return Sifted(
            matches.passes,
            cache.get("contested_events", [events], lambda: matches.rows),
        )

    @cached_property
    def _join(self) -> SpanJoin:
        return attribution.EVENT_SESSION_JOIN.fitted_to(self.sessions)

    @cached_property
    def _tallies(self) -> DataFrame:
        def count_events() -> DataFrame:
            counts = attribution.aggregate_session_events(
                self.sessions, self.events, self.join
            )
            return (
                attribution.merge_partial_aggregates(self.sessions, counts)
                if self.store_tallies
                else counts
            )

        if not self.store_tallies:
            return count_events()
        if self.kept is None:
            return create_scratch_store(self.events.sparkSession, "tallies").save(
                "tallies", count_events()
            )
        return self.kept.get("tallies", [self.sessions, self.events], count_events)


@dataclass(frozen=True)
class View:
    """A staging model, published as a view over its raw table."""

    staging: StagingModel
    schema: str | None = "staging"
    layers: ClassVar[Sequence[str]] = ("staging",)
    materialized: ClassVar[str] = "view"

    @property
    def name(self) -> str:
        """The name of the view."""
        return self.staging.name

    @property
    def inputs(self) -> Sequence[str]:
        """The relations that the view reads."""
        return (self.staging.raw.name,)

    def in_order(self, df: DataFrame) -> DataFrame:
        """Return ``df`` unchanged, since staging views have no sort order."""
        return df


@dataclass(frozen=True)
class Mart:
    """A model materialized as a table.

    Fact tables are partitioned by the date of ``time``, exposed in the catalog as ``day_column``.
    Report tables are small enough to leave unpartitioned, and are sorted on read by ``time``
    descending, followed by the ``then_by`` columns. ``arranged`` indicates that a fact table's
    computed rows are already clustered by day.
    """

    name: str
    group: str
    inputs: Sequence[str]
    compute: Callable[[MartInputs], DataFrame]
    time: str
    then_by: Sequence[str] = ()
    day_column: str | None = None
    arranged: bool = False
    uses_tallies: bool = False
    schema: str | None = "marts"
    materialized: ClassVar[str] = "table"

    @property
    def layers(self) -> Sequence[str]:
        """The layer selectors that include this model."""
        return ("marts", self.group)

    def in_order(self, df: DataFrame) -> DataFrame:
        """Apply the mart's sort order, if any, treating null as the largest value."""
        if not self.then_by:
            return df
        return df.orderBy(desc_nulls_first(self.time), *nulls_last(*self.then_by))

    @property
    def partition(self) -> Column | None:
        """The partition expression, or ``None`` if the mart is unpartitioned."""
        return by_day(self.time) if self.day_column else None

    def writing(self, spark: SparkSession) -> AbstractContextManager[None]:
        """Return the context manager for a full write of the mart.

        An ``arranged`` mart sorts its scan partitions, so their size is limited.
        """
        return limit_scan_partition_size(spark) if self.arranged else nullcontext()


Model = View | Mart

_INPUTS_WITHOUT_EVENTS = (PLAYERS.name, SESSIONS.name)
_INPUTS_WITH_EVENTS = (*_INPUTS_WITHOUT_EVENTS, EVENTS.name)

VIEWS = tuple(View(staging) for staging in STAGING_MODELS)
MARTS = (
    Mart(
        "fct_game_events",
        "core",
        _INPUTS_WITH_EVENTS,
        lambda inputs: core.event_fact(
            inputs.players,
            inputs.sessions,
            inputs.events,
            inputs.join,
            inputs.contested,
        ),
        time="event_at",
        day_column="event_date",
        arranged=True,
    ),
    Mart(
        "fct_sessions",
        "core",
        _INPUTS_WITH_EVENTS,
        lambda inputs: core.session_fact(
            inputs.players, inputs.sessions, inputs.tallies
        ),
        time="session_start_at",
        day_column="session_date",
        uses_tallies=True,
    ),
    Mart(
        "dim_players",
        "core",
        _INPUTS_WITHOUT_EVENTS,
        lambda inputs: core.player_dimension(
            inputs.players, inputs.sessions, inputs.as_of
        ),
        time="first_seen_at",
    ),
    Mart(
        "funnel_sessions",
        "analytics",
        _INPUTS_WITH_EVENTS,
        lambda inputs: daily.session_funnel(
            inputs.players,
            daily.step_flags(inputs.sessions, inputs.tallies, inputs.store_tallies),
        ),
        time="session_date",
        then_by=("platform", *daily.SEGMENT),
        uses_tallies=True,
    ),
    Mart(
        "daily_active_players",
        "analytics",
        _INPUTS_WITHOUT_EVENTS,
        lambda inputs: daily.daily_activity(inputs.players, inputs.sessions),
        time="session_date",
        then_by=("platform", *daily.SEGMENT),
    ),
    Mart(
        "retention",
        "analytics",
        _INPUTS_WITHOUT_EVENTS,
        lambda inputs: cohorts.retention_from_first_active_day(
            cohorts.cohort_daily_counts(inputs.players, inputs.sessions)
        ),
        time="cohort_date",
        then_by=("days_since_cohort", *daily.SEGMENT),
    ),
)
MODELS: dict[str, Model] = {model.name: model for model in (*VIEWS, *MARTS)}


def select_models(selection: Iterable[str] | None = None) -> list[Model]:
    """Select models by name or layer (staging, marts, core, analytics). Defaults to all models."""
    if selection is None:
        return list(MODELS.values())
    selectors = {selection} if isinstance(selection, str) else set(selection)
    valid_selectors = {
        name for model in MODELS.values() for name in (model.name, *model.layers)
    }
    if unknown := selectors - valid_selectors:
        raise ValueError(f"no such model or layer: {', '.join(sorted(unknown))}")
    return [
        model for model in MODELS.values() if selectors & {model.name, *model.layers}
    ]
