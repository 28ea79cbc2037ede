WITH shots AS (
    SELECT
        *,
        mean(headshot::INT) OVER () AS rate,
        count() OVER (
            PARTITION BY player_id ORDER BY epoch_us(event_at)
            RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING
        ) AS burst
    FROM (
        SELECT player_id, event_at, ${bool_field(headshot)} AS headshot
        FROM ${placed_events}
        WHERE event_name = 'enemy_killed' AND headshot IS NOT NULL
    )
)
SELECT
    player_id,
    count() AS kills,
    count() FILTER (headshot) AS headshots,
    (headshots - kills * rate) / nullif(sqrt(kills * rate * (1 - rate)), 0) AS z_score,
    max(burst) AS max_kills_per_minute,
    (z_score > 4 OR max_kills_per_minute > 30) IS TRUE AS suspicious
FROM shots
GROUP BY player_id, rate
HAVING kills >= 10
