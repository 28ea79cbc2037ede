-- What a mart holds once all deliveries are merged into all raw tables.
WITH merged_players AS ${merged(raw_players, player_deliveries, player_id)},
    merged_sessions AS ${merged(raw_sessions, session_deliveries, session_id)},
    merged_events AS ${merged(raw_game_events, event_deliveries, event_id)}
SELECT * FROM (
    WITH raw_players AS (FROM merged_players),
        raw_sessions AS (FROM merged_sessions),
        raw_game_events AS (FROM merged_events)
    FROM ${$1}
)
