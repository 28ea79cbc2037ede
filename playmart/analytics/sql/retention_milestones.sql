WITH cohorts AS (
    SELECT player_id, min(first_seen_at)::DATE AS cohort_date
    FROM ${stg_players}
    WHERE player_id IS NOT NULL
    GROUP BY ALL
), targets AS (
    SELECT player_id, ${week_of(cohort_date)} AS cohort_week, day_n, cohort_date + day_n AS target
    FROM (SELECT *, unnest([1, 7, 30]) AS day_n FROM cohorts)
)
SELECT
    cohort_week,
    day_n,
    count(DISTINCT player_id) AS eligible_players,
    count(DISTINCT player_id) FILTER (session_date = target) AS returned_on_day,
    count(DISTINCT player_id) FILTER (session_date BETWEEN target AND DATE '2024-04-07')
        AS returned_on_or_after,
    returned_on_day / eligible_players AS classic_rate,
    returned_on_or_after / eligible_players AS rolling_rate
FROM targets LEFT JOIN ${active_days} USING (player_id)
WHERE target <= DATE '2024-04-07'
GROUP BY cohort_week, day_n
