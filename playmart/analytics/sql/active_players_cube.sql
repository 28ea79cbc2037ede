SELECT
    ${week_of(session_start_at)} AS week_start,
    level,
    if(contains(level, 'p'), platform, NULL) AS platform,
    if(contains(level, 'c'), country_code, NULL) AS country_code,
    if(contains(level, 'd'), difficulty_selected, NULL) AS difficulty_selected,
    count(DISTINCT player_id) AS active_players,
    count(DISTINCT session_id) AS sessions
FROM (
    SELECT *, unnest(['pcd', 'pc', 'pd', 'cd', 'p', 'c', 'd', 'all']) AS level
    FROM ${sessions_with_players}
    WHERE player_id IS NOT NULL AND session_start_at IS NOT NULL
)
GROUP BY ALL
