"""The jobs and ready-made queries by name."""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from playmart.incremental import marts
from playmart.incremental.players import CurrentPlayers, PlayerHistory
from playmart.streaming.counts import DailyActives, HourlyEventCounts
from playmart.streaming.ingest import SourceChecks, StagedEvents
from playmart.streaming.matching import EventSessionMatches
from playmart.streaming.progress import PlayerProgress
from playmart.streaming.streaks import DeathStreaks
from playmart.streaming.visits import Visits

Query = Callable[[SparkSession, str], DataFrame]

INCREMENTAL_JOBS = {
    "players": CurrentPlayers,
    "players_history": PlayerHistory,
    "dim_players": marts.PlayerDimension,
    "fct_sessions": marts.SessionFact,
    "fct_game_events": marts.EventFact,
    "daily_active_players": marts.DailyActivePlayers,
    "funnel_sessions": marts.SessionFunnel,
    "retention": marts.Retention,
}
STREAM_JOBS = {
    "stage_events": StagedEvents,
    "source_checks": SourceChecks,
    "event_counts_hourly": HourlyEventCounts,
    "daily_active_players": DailyActives,
    "event_session_match": EventSessionMatches,
    "player_progress": PlayerProgress,
    "sessions_from_events": Visits,
    "death_streaks": DeathStreaks,
}

_PACKAGES = (
    "plans",
    "sources",
    "models",
    "quality",
    "analytics",
    "incremental",
    "streaming",
    "learning",
)


def discover_queries() -> dict[str, Query]:
    """The public functions of each package's ``queries`` module. Each takes a source folder."""
    modules = [import_module(f"playmart.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
