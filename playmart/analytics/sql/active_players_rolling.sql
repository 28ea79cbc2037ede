SELECT
    session_date + age AS activity_date,
    count(DISTINCT player_id) FILTER (age = 0) AS dau,
    count(DISTINCT player_id) FILTER (age < 7) AS wau,
    count(DISTINCT player_id) AS mau,
    dau / mau AS stickiness
FROM (SELECT *, unnest(range(30))::INT AS age FROM ${active_days})
GROUP BY activity_date
HAVING dau > 0
