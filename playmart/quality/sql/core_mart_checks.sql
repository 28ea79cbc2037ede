WITH dim_players AS MATERIALIZED ${dim_players},
    fct_sessions AS MATERIALIZED ${fct_sessions},
    fct_game_events AS MATERIALIZED ${fct_game_events}
SELECT * FROM (
    ${count_repeats(dim_players, player_id)}
    UNION ALL ${count_nulls(dim_players, player_id)}
    UNION ALL ${count_nulls(dim_players, first_seen_at)}
    UNION ALL ${count_nulls(dim_players, country_code)}
    UNION ALL ${count_nulls(dim_players, language_code)}
    UNION ALL ${count_nulls(dim_players, difficulty_selected)}
    UNION ALL ${count_out_of_range(dim_players, total_sessions)}
    UNION ALL ${count_out_of_range(dim_players, total_playtime_minutes)}
    UNION ALL ${count_out_of_range(dim_players, avg_session_duration_minutes)}
    UNION ALL ${count_out_of_range(dim_players, active_days)}
    UNION ALL ${count_out_of_range(dim_players, days_since_first_seen)}
    UNION ALL ${count_out_of_range(dim_players, days_since_last_session)}

    UNION ALL ${count_repeats(fct_sessions, session_id)}
    UNION ALL ${count_nulls(fct_sessions, session_id)}
    UNION ALL ${count_nulls(fct_sessions, player_id)}
    UNION ALL ${count_nulls(fct_sessions, session_start_at)}
    UNION ALL ${count_nulls(fct_sessions, session_end_at)}
    UNION ALL ${count_nulls(fct_sessions, platform)}
    UNION ALL ${count_nulls(fct_sessions, session_duration_minutes)}
    UNION ALL ${count_dangling(fct_sessions, player_id, dim_players)}
    UNION ALL ${count_out_of_range(fct_sessions, session_duration_minutes)}
    UNION ALL ${count_out_of_range(fct_sessions, total_events)}
    UNION ALL ${count_out_of_range(fct_sessions, deaths_count)}
    UNION ALL ${count_out_of_range(fct_sessions, enemies_killed)}
    UNION ALL ${count_out_of_range(fct_sessions, chapters_completed)}
    UNION ALL ${count_out_of_range(fct_sessions, events_per_minute)}

    UNION ALL ${count_repeats(fct_game_events, event_id)}
    UNION ALL ${count_nulls(fct_game_events, event_id)}
    UNION ALL ${count_nulls(fct_game_events, event_at)}
    UNION ALL ${count_nulls(fct_game_events, player_id)}
    UNION ALL ${count_nulls(fct_game_events, event_name)}
    UNION ALL ${count_dangling(fct_game_events, session_id, fct_sessions)}
    UNION ALL ${count_out_of_range(fct_game_events, seconds_since_session_start)}
) AS results (relation, check_name, column_name, failures)
