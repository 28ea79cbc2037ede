SELECT event.player_id, event_id, event_name, event_at, session_id, session_start_at, session_end_at
FROM (SELECT *, row_number() OVER () AS row_no FROM ${stg_game_events}) AS event
LEFT JOIN ${stg_sessions} AS span ON ${holds(span, event)}
QUALIFY 1 = row_number() OVER (
    PARTITION BY row_no ORDER BY session_start_at, session_id, session_end_at
)
