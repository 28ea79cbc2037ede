WITH required AS (
    SELECT 'stg_players' AS relation, player_id AS row_id, player_id, to_json(staged) AS fields
    FROM ${stg_players} AS staged
    UNION ALL
    SELECT 'stg_sessions', session_id, player_id, to_json(staged) FROM ${stg_sessions} AS staged
    UNION ALL
    SELECT 'stg_game_events', event_id, player_id, to_json(staged)
    FROM (SELECT event_id, event_at, player_id, event_name FROM ${stg_game_events}) AS staged
)
SELECT relation, column_name, row_id, player_id
FROM (SELECT *, unnest(json_keys(fields)) AS column_name FROM required)
WHERE json_type(fields, '/' || column_name) = 'NULL'
