WITH this_week AS (
    SELECT *, week_start = min(week_start) OVER (PARTITION BY player_id) AS is_new
    FROM ${active_weeks}
), week_before AS (
    SELECT player_id, week_start + 7 AS week_start, true AS was_active FROM this_week
)
SELECT
    week_start,
    count(is_new) AS active_players,
    count() FILTER (is_new) AS new_players,
    count(is_new) FILTER (was_active) AS retained_players,
    active_players - new_players - retained_players AS returning_players,
    count() FILTER (is_new IS NULL) AS lapsed_players
FROM this_week FULL JOIN week_before USING (player_id, week_start)
GROUP BY week_start
