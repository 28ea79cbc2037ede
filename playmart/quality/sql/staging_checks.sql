WITH stg_players AS ${stg_players},
    stg_sessions AS ${stg_sessions},
    stg_game_events AS ${stg_game_events}
SELECT * FROM (
    ${count_repeats(stg_players, player_id)}
    UNION ALL ${count_nulls(stg_players, player_id)}
    UNION ALL ${count_nulls(stg_players, first_seen_at)}
    UNION ALL ${count_nulls(stg_players, country_code)}
    UNION ALL ${count_nulls(stg_players, language_code)}
    UNION ALL ${count_nulls(stg_players, difficulty_selected)}
    UNION ALL ${count_unlisted(stg_players, country_code)}
    UNION ALL ${count_unlisted(stg_players, language_code)}
    UNION ALL ${count_unlisted(stg_players, difficulty_selected)}

    UNION ALL ${count_repeats(stg_sessions, session_id)}
    UNION ALL ${count_nulls(stg_sessions, session_id)}
    UNION ALL ${count_nulls(stg_sessions, player_id)}
    UNION ALL ${count_nulls(stg_sessions, session_start_at)}
    UNION ALL ${count_nulls(stg_sessions, session_end_at)}
    UNION ALL ${count_nulls(stg_sessions, platform)}
    UNION ALL ${count_nulls(stg_sessions, session_duration_minutes)}
    UNION ALL ${count_dangling(stg_sessions, player_id, stg_players)}
    UNION ALL ${count_unlisted(stg_sessions, platform)}
    UNION ALL ${count_out_of_range(stg_sessions, session_duration_minutes)}

    UNION ALL ${count_repeats(stg_game_events, event_id)}
    UNION ALL ${count_nulls(stg_game_events, event_id)}
    UNION ALL ${count_nulls(stg_game_events, event_at)}
    UNION ALL ${count_nulls(stg_game_events, player_id)}
    UNION ALL ${count_nulls(stg_game_events, event_name)}
    UNION ALL ${count_dangling(stg_game_events, player_id, stg_players)}
    UNION ALL ${count_unlisted(stg_game_events, platform)}
    UNION ALL ${count_unlisted(stg_game_events, event_name)}
) AS results (relation, check_name, column_name, failures)
