WITH lives AS (
    SELECT
        player_id,
        difficulty_selected,
        max(session_date) - min(session_date) AS lifetime_days,
        max(session_date) < DATE '2024-03-25' AS gone
    FROM ${active_days} LEFT JOIN ${stg_players} USING (player_id)
    WHERE session_date BETWEEN DATE '2024-02-05' AND DATE '2024-04-07'
    GROUP BY ALL
), steps AS (
    SELECT
        difficulty_selected,
        lifetime_days,
        sum(count()) OVER (PARTITION BY difficulty_selected ORDER BY lifetime_days DESC)::BIGINT
            AS at_risk,
        count() FILTER (gone) AS churned,
        count() FILTER (NOT gone) AS censored
    FROM lives
    GROUP BY difficulty_selected, lifetime_days
)
SELECT
    *,
    product(1 - churned / at_risk) OVER (PARTITION BY difficulty_selected ORDER BY lifetime_days)
        AS survival
FROM steps
