SELECT DISTINCT ON (event_id)
    event_id, event_at, event.player_id, session_id, event_name, event.platform, game_version,
    properties, country_code, language_code, difficulty_selected, session_start_at, session_end_at,
    epoch(date_trunc('second', event_at) - date_trunc('second', session_start_at))::BIGINT
        AS seconds_since_session_start
FROM ${stg_game_events} AS event
LEFT JOIN ${stg_players} USING (player_id)
LEFT JOIN ${stg_sessions} AS span ON ${holds(span, event)}
ORDER BY
    session_start_at, session_id, event_at, event.player_id, event_name, event.platform,
    game_version, properties, country_code, language_code, difficulty_selected, session_end_at
