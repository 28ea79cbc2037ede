"""Data quality check suites for each source and model."""

from typing import TypeVar

from playmart.functions.payload import EVENT_NAMES
from playmart.models.core import PLAYER_ATTRIBUTES
from playmart.models.daily import DAILY_DIMENSIONS, FUNNEL_STEPS, SEGMENT
from playmart.quality.checks import (
    AcceptedRange,
    AcceptedValues,
    Check,
    NoOverlap,
    NotNull,
    Relationship,
    Unique,
)

# Accepted values for the categorical columns.
PLATFORMS = ("ps5", "pc")
DIFFICULTIES = ("easy", "normal", "hard", "grounded")
COUNTRIES = ("US", "PL", "DE", "FR", "ES", "BY")
LANGUAGES = ("en", "pl", "de", "fr", "es", "be")

SESSION_OVERLAP = NoOverlap("player_id")

SomeCheck = TypeVar("SomeCheck", bound=Check)


def _primary_key_checks(column: str) -> list[Check]:
    return [Unique(column), NotNull(column)]


def _not_null_checks(*columns: str) -> list[Check]:
    return [NotNull(column) for column in columns]


def _non_negative_checks(*columns: str) -> list[Check]:
    return [AcceptedRange(column, minimum=0) for column in columns]


def _percentage_checks(*columns: str) -> list[Check]:
    return [AcceptedRange(column, minimum=0, maximum=100) for column in columns]


_BASE_PLAYER_CHECKS = [
    *_primary_key_checks("player_id"),
    *_not_null_checks("first_seen_at", *PLAYER_ATTRIBUTES),
]
_BASE_SESSION_CHECKS = [
    *_primary_key_checks("session_id"),
    *_not_null_checks("player_id", "session_start_at", "session_end_at", "platform"),
    *_not_null_checks("session_duration_minutes"),
    *_non_negative_checks("session_duration_minutes"),
]
_BASE_EVENT_CHECKS = [
    *_primary_key_checks("event_id"),
    *_not_null_checks("event_at", "player_id", "event_name"),
]
_PLATFORM_CHECK = AcceptedValues("platform", PLATFORMS)
_DIFFICULTY_CHECK = AcceptedValues("difficulty_selected", DIFFICULTIES)
_EVENT_NAME_CHECK = AcceptedValues("event_name", EVENT_NAMES)

CHECKS: dict[str, list[Check]] = {
    "raw_players": [
        *_primary_key_checks("player_id"),
        NotNull("first_seen_at"),
        _DIFFICULTY_CHECK,
    ],
    "raw_sessions": [
        *_primary_key_checks("session_id"),
        *_not_null_checks("player_id", "session_start", "session_end"),
        Relationship("player_id", "raw_players"),
        _PLATFORM_CHECK,
        SESSION_OVERLAP,
    ],
    "raw_game_events": [
        *_primary_key_checks("event_id"),
        *_not_null_checks("event_time", "player_id", "event_name"),
        Relationship("player_id", "raw_players"),
        _PLATFORM_CHECK,
        _EVENT_NAME_CHECK,
    ],
    "stg_players": [
        *_BASE_PLAYER_CHECKS,
        AcceptedValues("country_code", COUNTRIES),
        AcceptedValues("language_code", LANGUAGES),
        _DIFFICULTY_CHECK,
    ],
    "stg_sessions": [
        *_BASE_SESSION_CHECKS,
        Relationship("player_id", "stg_players"),
        _PLATFORM_CHECK,
    ],
    "stg_game_events": [
        *_BASE_EVENT_CHECKS,
        Relationship("player_id", "stg_players"),
        _PLATFORM_CHECK,
        _EVENT_NAME_CHECK,
    ],
    "dim_players": [
        *_BASE_PLAYER_CHECKS,
        *_non_negative_checks(
            "total_sessions", "total_playtime_minutes", "avg_session_duration_minutes"
        ),
        *_non_negative_checks(
            "active_days", "days_since_first_seen", "days_since_last_session"
        ),
    ],
    "fct_sessions": [
        *_BASE_SESSION_CHECKS,
        Relationship("player_id", "dim_players"),
        *_non_negative_checks(
            "total_events", "deaths_count", "enemies_killed", "chapters_completed"
        ),
        *_non_negative_checks("events_per_minute"),
    ],
    "fct_game_events": [
        *_BASE_EVENT_CHECKS,
        Relationship("session_id", "fct_sessions"),
        *_non_negative_checks("seconds_since_session_start"),
    ],
    "daily_active_players": [
        *_not_null_checks(
            *DAILY_DIMENSIONS,
            "active_players",
            "total_sessions",
            "total_playtime_minutes",
        ),
        *_non_negative_checks(
            "active_players", "total_sessions", "total_playtime_minutes"
        ),
        *_non_negative_checks(
            "avg_sessions_per_player", "avg_playtime_minutes_per_player"
        ),
    ],
    "funnel_sessions": [
        *_not_null_checks(*DAILY_DIMENSIONS, "total_sessions"),
        *_non_negative_checks(
            "total_sessions", *(f"sessions_with_{step}" for step in FUNNEL_STEPS)
        ),
        *_percentage_checks(*(f"{step}_rate_pct" for step in FUNNEL_STEPS[:-1])),
        *_non_negative_checks(
            "avg_chapters_started", "avg_checkpoints_reached", "avg_chapters_completed"
        ),
        *_non_negative_checks("avg_session_duration_minutes"),
    ],
    "retention": [
        *_not_null_checks("cohort_date", *SEGMENT, "days_since_cohort"),
        *_not_null_checks("active_players", "cohort_size", "retention_rate_pct"),
        *_non_negative_checks("days_since_cohort", "active_players", "cohort_size"),
        *_percentage_checks("retention_rate_pct"),
    ],
}


def get_checks_by_type(relation: str, check_type: type[SomeCheck]) -> list[SomeCheck]:
    """Return the relation's checks of the given type."""
    return [check for check in CHECKS[relation] if isinstance(check, check_type)]


def get_column_checks(relation: str) -> list[Check]:
    """Return the relation's single-column checks, which excludes the session overlap check."""
    return [check for check in CHECKS[relation] if check is not SESSION_OVERLAP]
