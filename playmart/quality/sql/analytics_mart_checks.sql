WITH daily_active_players AS MATERIALIZED ${daily_active_players},
    funnel_sessions AS MATERIALIZED ${funnel_sessions},
    retention AS MATERIALIZED ${retention}
SELECT * FROM (
    ${count_nulls(daily_active_players, session_date)}
    UNION ALL ${count_nulls(daily_active_players, platform)}
    UNION ALL ${count_nulls(daily_active_players, country_code)}
    UNION ALL ${count_nulls(daily_active_players, difficulty_selected)}
    UNION ALL ${count_nulls(daily_active_players, active_players)}
    UNION ALL ${count_nulls(daily_active_players, total_sessions)}
    UNION ALL ${count_nulls(daily_active_players, total_playtime_minutes)}
    UNION ALL ${count_out_of_range(daily_active_players, active_players)}
    UNION ALL ${count_out_of_range(daily_active_players, total_sessions)}
    UNION ALL ${count_out_of_range(daily_active_players, total_playtime_minutes)}
    UNION ALL ${count_out_of_range(daily_active_players, avg_sessions_per_player)}
    UNION ALL ${count_out_of_range(daily_active_players, avg_playtime_minutes_per_player)}

    UNION ALL ${count_nulls(funnel_sessions, session_date)}
    UNION ALL ${count_nulls(funnel_sessions, platform)}
    UNION ALL ${count_nulls(funnel_sessions, country_code)}
    UNION ALL ${count_nulls(funnel_sessions, difficulty_selected)}
    UNION ALL ${count_nulls(funnel_sessions, total_sessions)}
    UNION ALL ${count_out_of_range(funnel_sessions, total_sessions)}
    UNION ALL ${count_out_of_range(funnel_sessions, sessions_with_game_started)}
    UNION ALL ${count_out_of_range(funnel_sessions, sessions_with_chapter_started)}
    UNION ALL ${count_out_of_range(funnel_sessions, sessions_with_checkpoint_reached)}
    UNION ALL ${count_out_of_range(funnel_sessions, sessions_with_chapter_completed)}
    UNION ALL ${count_out_of_range(funnel_sessions, sessions_with_game_closed)}
    UNION ALL ${count_out_of_range(funnel_sessions, game_started_rate_pct)}
    UNION ALL ${count_out_of_range(funnel_sessions, chapter_started_rate_pct)}
    UNION ALL ${count_out_of_range(funnel_sessions, checkpoint_reached_rate_pct)}
    UNION ALL ${count_out_of_range(funnel_sessions, chapter_completed_rate_pct)}
    UNION ALL ${count_out_of_range(funnel_sessions, avg_chapters_started)}
    UNION ALL ${count_out_of_range(funnel_sessions, avg_checkpoints_reached)}
    UNION ALL ${count_out_of_range(funnel_sessions, avg_chapters_completed)}
    UNION ALL ${count_out_of_range(funnel_sessions, avg_session_duration_minutes)}

    UNION ALL ${count_nulls(retention, cohort_date)}
    UNION ALL ${count_nulls(retention, country_code)}
    UNION ALL ${count_nulls(retention, difficulty_selected)}
    UNION ALL ${count_nulls(retention, days_since_cohort)}
    UNION ALL ${count_nulls(retention, active_players)}
    UNION ALL ${count_nulls(retention, cohort_size)}
    UNION ALL ${count_nulls(retention, retention_rate_pct)}
    UNION ALL ${count_out_of_range(retention, days_since_cohort)}
    UNION ALL ${count_out_of_range(retention, active_players)}
    UNION ALL ${count_out_of_range(retention, cohort_size)}
    UNION ALL ${count_out_of_range(retention, retention_rate_pct)}
) AS results (relation, check_name, column_name, failures)
