"""Model and column descriptions, published as catalog comments."""

MODEL_DESCRIPTIONS = {
    "stg_players": "Every raw player row, with its time read and its codes in one case",
    "stg_sessions": "Every raw session row, with its times read and its duration",
    "stg_game_events": "Every raw event row, with its time read and its payload untouched",
    "dim_players": "Each player row with lifetime session totals and recency",
    "fct_sessions": "Each session with player attributes and the counts of the events in its span",
    "fct_game_events": "One row per event id, with its earliest session and player attributes",
    "daily_active_players": "Players, sessions and playtime per day, platform and player segment",
    "funnel_sessions": "Sessions that reach each step, per day, platform and player segment",
    "retention": "Active players per cohort and day, for days below the cohort's first active day",
}

# A column name has the same meaning in every model that uses it.
COLUMN_DESCRIPTIONS = {
    "player_id": "Account id; may be null, repeated or unknown",
    "session_id": "Session id; may be null or repeated",
    "event_id": "Event id; unique only in the event fact",
    "first_seen_at": "Wall-clock time of first contact; null if unreadable",
    "country_code": "Country in upper case; null for an unknown player",
    "language_code": "Language in lower case",
    "difficulty_selected": "Difficulty in lower case",
    "platform": "Platform in lower case",
    "session_start_at": "Wall-clock start, inclusive; null if unreadable",
    "session_end_at": "Wall-clock end, inclusive; null if unreadable",
    "session_duration_minutes": "Minute boundaries from start to end; may be negative",
    "session_date": "Date of the session's start",
    "event_at": "Wall-clock time of the event; null if unreadable",
    "event_date": "Date of the event",
    "event_name": "Kind of event in lower case",
    "game_version": "Client version as sent",
    "properties": "JSON payload as sent",
    "seconds_since_session_start": "Second boundaries from the session's start to the event",
    "first_session_at": "Start of the earliest session",
    "last_session_at": "Start of the latest session",
    "active_days": "Dates on which a session starts",
    "days_since_first_seen": "Midnights from first contact to the time of the build",
    "days_since_last_session": "Midnights from the last session's start to the time of the build",
    "total_events": "Events in the span; one counts in every session that holds it",
    "unique_event_types": "Distinct event names in the span; null without events",
    "events_per_minute": "Events per minute of duration; 0 unless that is positive",
    "total_playtime_minutes": "Sum of session durations",
    "active_players": "Distinct players with a session that starts on the date",
    "cohort_date": "Date of first contact",
    "days_since_cohort": "Days from the cohort date to the active date",
    "cohort_size": "Players active on the cohort's first active day, not all its members",
    "retention_rate_pct": "Active players as a percentage of cohort_size",
}
