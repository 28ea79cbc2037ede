SELECT * FROM (
    ${count_repeats(raw_players, player_id)}
    UNION ALL ${count_nulls(raw_players, player_id)}
    UNION ALL ${count_nulls(raw_players, first_seen_at)}
    UNION ALL ${count_unlisted(raw_players, difficulty_selected)}

    UNION ALL ${count_repeats(raw_sessions, session_id)}
    UNION ALL ${count_nulls(raw_sessions, session_id)}
    UNION ALL ${count_nulls(raw_sessions, player_id)}
    UNION ALL ${count_nulls(raw_sessions, session_start)}
    UNION ALL ${count_nulls(raw_sessions, session_end)}
    UNION ALL ${count_dangling(raw_sessions, player_id, raw_players)}
    UNION ALL ${count_unlisted(raw_sessions, platform)}

    UNION ALL ${count_repeats(raw_game_events, event_id)}
    UNION ALL ${count_nulls(raw_game_events, event_id)}
    UNION ALL ${count_nulls(raw_game_events, event_time)}
    UNION ALL ${count_nulls(raw_game_events, player_id)}
    UNION ALL ${count_nulls(raw_game_events, event_name)}
    UNION ALL ${count_dangling(raw_game_events, player_id, raw_players)}
    UNION ALL ${count_unlisted(raw_game_events, platform)}
    UNION ALL ${count_unlisted(raw_game_events, event_name)}
) AS results (relation, check_name, column_name, failures)
