"""Staging models: parse timestamps and normalize case without filtering or deduplicating rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playmart.functions.clock import MINUTE, parse_timestamp_sql, time_bucket_sql
from playmart.sources.parquet import read_deliveries, read_raw
from playmart.sources.schemas import (
    DELIVERY_COLUMNS,
    RAW_EVENTS,
    RAW_PLAYERS,
    RAW_SESSIONS,
    RawTable,
)


@dataclass(frozen=True, eq=False)
class StagingModel:
    """A staging model, defined as SQL expressions shared by views, batch jobs and streams."""

    name: str
    raw: RawTable
    columns: Sequence[str]

    @property
    def names(self) -> list[str]:
        """The names of the staged columns."""
        return [column.rpartition(" ")[2] for column in self.columns]

    def stage(self, raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Stage a raw batch or streaming DataFrame, passing the ``keep`` columns through."""
        return raw_df.selectExpr(*keep, *self.columns)

    def read(self, spark: SparkSession, source: str) -> DataFrame:
        """Read and stage the source's raw table."""
        return self.stage(read_raw(spark, source, self.raw))

    def read_deliveries(self, spark: SparkSession, source: str) -> DataFrame:
        """Read and stage the source's deliveries, keeping the loader's metadata columns."""
        return self.stage(
            read_deliveries(spark, source, self.raw), keep=DELIVERY_COLUMNS
        )

    def view_sql(self, raw_relation: str) -> str:
        """Return the model as a SELECT statement over a catalog table."""
        return f"SELECT {', '.join(self.columns)} FROM {raw_relation}"


PLAYERS = StagingModel(
    "stg_players",
    RAW_PLAYERS,
    columns=(
        "player_id",
        f"{parse_timestamp_sql('first_seen_at')} AS first_seen_at",
        "upper(country) AS country_code",
        "lower(language) AS language_code",
        "lower(difficulty_selected) AS difficulty_selected",
    ),
)

# Counts minute boundaries crossed: 10:00:59 to 10:01:01 is 1, and 10:00:01 to 10:00:59 is 0.
_DURATION_MINUTES_SQL = f"{time_bucket_sql('session_end_at', MINUTE)} - {time_bucket_sql('session_start_at', MINUTE)}"

SESSIONS = StagingModel(
    "stg_sessions",
    RAW_SESSIONS,
    columns=(
        "session_id",
        "player_id",
        f"{parse_timestamp_sql('session_start')} AS session_start_at",
        f"{parse_timestamp_sql('session_end')} AS session_end_at",
        "lower(platform) AS platform",
        f"{_DURATION_MINUTES_SQL} AS session_duration_minutes",
    ),
)

EVENTS = StagingModel(
    "stg_game_events",
    RAW_EVENTS,
    columns=(
        "event_id",
        "player_id",
        "game_version",
        "properties",
        f"{parse_timestamp_sql('event_time')} AS event_at",
        "lower(event_name) AS event_name",
        "lower(platform) AS platform",
    ),
)

STAGING_MODELS = (PLAYERS, SESSIONS, EVENTS)
