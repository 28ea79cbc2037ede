SELECT *
FROM (
    SELECT 'raw_sessions' AS relation, session_id AS row_id, player_id FROM raw_sessions
    UNION ALL
    SELECT 'raw_game_events', event_id, player_id FROM raw_game_events
)
ANTI JOIN raw_players USING (player_id)
WHERE player_id IS NOT NULL
