"""Current player records (SCD Type 1), player history (SCD Type 2) and point-in-time joins."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from playmart.incremental.deliveries import get_latest_deliveries
from playmart.incremental.job import IncrementalJob, Ledger
from playmart.models.core import PLAYER_ATTRIBUTES
from playmart.models.daily import SEGMENT
from playmart.models.staging import PLAYERS, StagingModel
from playmart.operators.joins import (
    null_safe_semi_join,
    lookup,
    union_all,
    null_safe_anti_join,
)
from playmart.operators.rows import first_row_per_group, nulls_last
from playmart.storage.partitions import PartitionedTable
from playmart.storage.tables import Draft


def deduplicate_players(players: DataFrame) -> DataFrame:
    """Keep the first row per non-null player id, ordered by attribute values with nulls last."""
    sort_order = nulls_last(*PLAYER_ATTRIBUTES, "first_seen_at")
    return first_row_per_group(
        players.dropna(subset="player_id"), ["player_id"], sort_order
    )


class CurrentPlayers(IncrementalJob):
    """Maintains one current row per player. ``action`` marks it as kept, updated or inserted."""

    follows = (PLAYERS,)
    table = "players"

    def _build(self, players: DataFrame) -> list[Draft]:
        audit_columns = {
            "updated_at": lit(None).cast("timestamp_ntz"),
            "action": lit("kept"),
        }
        return [
            self.store.replace(
                self.table, deduplicate_players(players).withColumns(audit_columns)
            )
        ]

    def _apply(
        self, new_deliveries: Mapping[StagingModel, DataFrame], ledger: Ledger
    ) -> list[Draft]:
        existing, keys = self.result(), ["player_id"]
        had_raw_row = col("action").isin("kept", "updated")
        audit_columns = {
            "updated_at": col("loaded_at"),
            "action": when(had_raw_row, "updated").otherwise("inserted"),
        }
        updates = (
            get_latest_deliveries(new_deliveries[PLAYERS], keys)
            .transform(lookup, existing.select(*keys, *audit_columns), keys)
            .filter("updated_at IS NULL OR updated_at <= loaded_at")
            .withColumns(audit_columns)
        )
        return [
            PartitionedTable(self.store, self.table, keys).upsert(
                updates.select(*existing.columns)
            )
        ]


class PlayerHistory(IncrementalJob):
    """Maintains an SCD Type 2 history of each player's country, language and difficulty.

    ``valid_from`` is null for a version from the raw table, and ``valid_to`` is null for the current
    version. A late load can fall between two versions, so each increment replays all deliveries
    for the affected players.
    """

    follows = (PLAYERS,)
    table = "players_history"

    def _build(self, players: DataFrame) -> list[Draft]:
        initial_states = deduplicate_players(players).withColumn(
            "valid_from", lit(None).cast("timestamp_ntz")
        )
        return [self.store.replace(self.table, _build_versions(initial_states))]

    def _apply(
        self, new_deliveries: Mapping[StagingModel, DataFrame], ledger: Ledger
    ) -> list[Draft]:
        existing, keys = self.result(), ["player_id"]
        initial_states = null_safe_semi_join(
            existing.filter("valid_from IS NULL"), new_deliveries[PLAYERS], keys
        )
        delivered_states = _get_latest_state_per_load(
            null_safe_semi_join(
                self._delivered(PLAYERS, ledger), new_deliveries[PLAYERS], keys
            )
        )
        rebuilt_versions = _build_versions(
            union_all([initial_states, delivered_states])
        )
        unchanged = null_safe_anti_join(existing, new_deliveries[PLAYERS], keys)
        return [self.store.replace(self.table, unchanged.unionByName(rebuilt_versions))]


def join_sessions_point_in_time(
    players: DataFrame, player_deliveries: DataFrame, session_deliveries: DataFrame
) -> DataFrame:
    """Join each delivered session to its player's country and difficulty as of the session start.

    ``origin`` indicates whether the values come from a delivery or the raw table, or are unknown.
    Sessions with a null start time use the raw table's values.
    """
    states = union_all(
        [deduplicate_players(players), _get_latest_state_per_load(player_deliveries)]
    )
    origin = when(col("valid_from").isNull(), "raw").otherwise("delivery")
    validity_periods = states.select(
        "player_id",
        *SEGMENT,
        col("valid_from").alias("known_from"),
        lead("valid_from").over(_load_order_window()).alias("known_until"),
        origin.alias("origin"),
    )
    session_start = col("session_start_at")
    is_known = col("known_from").isNull() | (col("known_from") <= session_start)
    is_superseded = coalesce(col("known_until") <= session_start, lit(False))
    sessions = session_deliveries.select(
        "delivery_id", "session_id", "player_id", session_start
    )
    return (
        lookup(
            sessions, validity_periods, ["player_id"], where=is_known & ~is_superseded
        )
        .drop("known_until")
        .fillna("unknown", ["origin"])
    )


def _get_latest_state_per_load(deliveries: DataFrame) -> DataFrame:
    latest = get_latest_deliveries(
        deliveries.dropna(subset="player_id"), ["player_id", "loaded_at"]
    )
    return latest.select(
        "player_id", *PLAYER_ATTRIBUTES, col("loaded_at").alias("valid_from")
    )


def _load_order_window() -> WindowSpec:
    """Return a window over each player's states in load order.

    States are already deduplicated to at most one per player and load.
    """
    return Window.partitionBy("player_id").orderBy(asc_nulls_first("valid_from"))


def _build_versions(states: DataFrame) -> DataFrame:
    """Drop consecutive duplicate states, then assign version numbers and validity periods."""
    state = struct(*PLAYER_ATTRIBUTES)
    window = _load_order_window()
    valid_to = lead("valid_from").over(window)
    return (
        states.withColumn("unchanged", state.eqNullSafe(lag(state).over(window)))
        .filter(~col("unchanged"))
        .select(
            "player_id",
            row_number().over(window).alias("version_no"),
            *PLAYER_ATTRIBUTES,
            "valid_from",
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )
