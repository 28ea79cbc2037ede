WITH stg_players AS ${stg_players},
    stg_sessions AS ${stg_sessions},
    stg_game_events AS ${stg_game_events}
SELECT * FROM ${unlisted(raw_players, difficulty_selected)}
UNION ALL ${unlisted(raw_sessions, platform)}
UNION ALL ${unlisted(raw_game_events, event_name)}
UNION ALL ${unlisted(raw_game_events, platform)}
UNION ALL ${unlisted(stg_players, country_code)}
UNION ALL ${unlisted(stg_players, language_code)}
UNION ALL ${unlisted(stg_players, difficulty_selected)}
UNION ALL ${unlisted(stg_sessions, platform)}
UNION ALL ${unlisted(stg_game_events, event_name)}
UNION ALL ${unlisted(stg_game_events, platform)}
