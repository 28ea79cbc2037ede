SELECT
    session_start_at::DATE AS session_date, platform, country_code, difficulty_selected,
    count(DISTINCT player_id) AS active_players,
    count(DISTINCT session_id) AS sessions
FROM ${sessions_with_players}
WHERE player_id IS NOT NULL AND session_start_at IS NOT NULL
GROUP BY ALL
