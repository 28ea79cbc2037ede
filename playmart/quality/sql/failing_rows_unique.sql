SELECT * FROM ${repeated_ids(raw_players, player_id)}
UNION ALL ${repeated_ids(raw_sessions, session_id)}
UNION ALL ${repeated_ids(raw_game_events, event_id)}
