-- Each column with its declared width, and whether it holds times.
SELECT * FROM ${column_profile(raw_players, player_id, 255, false)}
UNION ALL ${column_profile(raw_players, first_seen_at, NULL, true)}
UNION ALL ${column_profile(raw_players, country, 10, false)}
UNION ALL ${column_profile(raw_players, language, 10, false)}
UNION ALL ${column_profile(raw_players, difficulty_selected, 20, false)}
UNION ALL ${column_profile(raw_sessions, session_id, 255, false)}
UNION ALL ${column_profile(raw_sessions, player_id, 255, false)}
UNION ALL ${column_profile(raw_sessions, session_start, NULL, true)}
UNION ALL ${column_profile(raw_sessions, session_end, NULL, true)}
UNION ALL ${column_profile(raw_sessions, platform, 10, false)}
UNION ALL ${column_profile(raw_game_events, event_id, 255, false)}
UNION ALL ${column_profile(raw_game_events, event_time, NULL, true)}
UNION ALL ${column_profile(raw_game_events, player_id, 255, false)}
UNION ALL ${column_profile(raw_game_events, event_name, 100, false)}
UNION ALL ${column_profile(raw_game_events, platform, 10, false)}
UNION ALL ${column_profile(raw_game_events, game_version, 20, false)}
UNION ALL ${column_profile(raw_game_events, properties, NULL, false)}
