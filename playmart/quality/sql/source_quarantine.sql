WITH players AS (
    SELECT *, CASE
        WHEN player_id IS NULL OR first_seen_at IS NULL OR country_code IS NULL
            OR language_code IS NULL OR difficulty_selected IS NULL THEN 'null_value'
        WHEN NOT ${is_listed(country_code)} OR NOT ${is_listed(language_code)}
            OR NOT ${is_listed(difficulty_selected)} THEN 'bad_value'
    END AS flaw
    FROM ${stg_players}
), sessions AS (
    SELECT *, CASE
        WHEN session_id IS NULL OR player_id IS NULL OR platform IS NULL
            OR session_duration_minutes IS NULL THEN 'null_value'
        WHEN NOT ${is_listed(platform)} OR session_duration_minutes < 0 THEN 'bad_value'
    END AS flaw
    FROM ${stg_sessions}
), happenings AS (
    SELECT *, CASE
        WHEN event_id IS NULL OR event_at IS NULL OR player_id IS NULL OR event_name IS NULL
            THEN 'null_value'
        WHEN NOT ${is_listed(platform)} OR NOT ${is_listed(event_name)} THEN 'bad_value'
    END AS flaw
    FROM ${stg_game_events}
), judged AS (
    SELECT 'stg_players' AS relation, * FROM ${row_outcomes(players, player_id)}
    UNION ALL SELECT 'stg_sessions', * FROM ${row_outcomes(sessions, session_id)}
    UNION ALL SELECT 'stg_game_events', * FROM ${row_outcomes(happenings, event_id)}
), clean_players AS (
    SELECT player_id, true AS known FROM judged WHERE relation = 'stg_players' AND outcome = 'clean'
)
SELECT
    relation,
    if(outcome = 'clean' AND known IS NULL, 'unknown_player', outcome) AS outcome,
    count() AS row_count
FROM judged LEFT JOIN clean_players USING (player_id)
GROUP BY ALL
