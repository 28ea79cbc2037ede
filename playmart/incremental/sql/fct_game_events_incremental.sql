WITH merged_sessions AS ${merged(raw_sessions, session_deliveries, session_id)},
    merged_events AS ${merged(raw_game_events, event_deliveries, event_id)}
SELECT * FROM (
    WITH raw_sessions AS (FROM merged_sessions), raw_game_events AS (FROM merged_events)
    FROM ${fct_game_events}
)
