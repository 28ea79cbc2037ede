SELECT event_id, session_id, event.player_id, event_name, event_at, session_start_at, session_end_at
FROM ${stg_game_events} AS event
JOIN ${stg_sessions} AS span ON ${holds(span, event)}
