SELECT * FROM ${freshness(stg_players, first_seen_at)}
UNION ALL ${freshness(stg_sessions, session_start_at)}
UNION ALL ${freshness(stg_game_events, event_at)}
