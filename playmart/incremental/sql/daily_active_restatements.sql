WITH merged_sessions AS ${merged(raw_sessions, session_deliveries, session_id)}, figures AS (
    SELECT *, false AS merged FROM ${daily_active_players}
    UNION ALL
    SELECT *, true FROM (WITH raw_sessions AS (FROM merged_sessions) FROM ${daily_active_players})
)
SELECT
    session_date, platform, country_code, difficulty_selected,
    CASE WHEN count() = 2 THEN 'changed' WHEN bool_or(merged) THEN 'added' ELSE 'removed' END
        AS change_type,
    max(active_players) FILTER (NOT merged) AS players_before,
    max(active_players) FILTER (merged) AS players_after,
    max(total_sessions) FILTER (NOT merged) AS sessions_before,
    max(total_sessions) FILTER (merged) AS sessions_after,
    max(total_playtime_minutes) FILTER (NOT merged) AS minutes_before,
    max(total_playtime_minutes) FILTER (merged) AS minutes_after
FROM figures
WHERE session_date IS NULL OR session_date <= DATE '2024-04-07'
GROUP BY session_date, platform, country_code, difficulty_selected
HAVING [players_before, sessions_before, minutes_before]
    IS DISTINCT FROM [players_after, sessions_after, minutes_after]
