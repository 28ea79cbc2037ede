WITH days AS (
    FROM ${active_days} WHERE session_date <= DATE '2024-04-07'
), firsts (player_id, began) AS (
    FROM days EXCEPT SELECT player_id, session_date + 1 FROM days
), lasts (player_id, ended) AS (
    FROM days EXCEPT SELECT player_id, session_date - 1 FROM days
), runs AS (
    SELECT
        player_id,
        began,
        min(ended) FILTER (ended >= began) - began + 1 AS length,
        began - max(ended) FILTER (ended < began) - 1 AS pause
    FROM firsts JOIN lasts USING (player_id)
    GROUP BY player_id, began
)
SELECT
    player_id,
    count() AS streaks,
    max(length) AS longest_streak_days,
    first(began ORDER BY length DESC, began) AS longest_streak_start,
    max(if(began + length::INT > DATE '2024-04-07', length, 0)) AS current_streak_days,
    max(pause) AS longest_break_days
FROM runs
GROUP BY player_id
