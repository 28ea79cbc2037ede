WITH neighbours AS (
    SELECT
        player_id,
        event_name AS from_name,
        lead(event_name) OVER in_time AS to_name,
        event_at,
        lead(event_at) OVER in_time AS next_at
    FROM ${placed_events}
    WHERE event_name IS NOT NULL
    WINDOW in_time AS (PARTITION BY player_id ORDER BY event_at, event_id, event_name)
)
SELECT
    from_name,
    to_name,
    count() AS transitions,
    count(DISTINCT player_id) AS players,
    count() / sum(count()) OVER (PARTITION BY from_name) AS share,
    mean(${seconds_between(event_at, next_at)}) AS avg_gap_seconds
FROM neighbours
WHERE next_at <= event_at + INTERVAL 30 MINUTES
GROUP BY from_name, to_name
