SELECT
    date_trunc('hour', event_at) AS hour_start,
    event_name,
    count(DISTINCT event_id) AS events,
    count(DISTINCT player_id) AS players
FROM ${staged_events(event_deliveries)}
WHERE event_at BETWEEN loaded_at - INTERVAL 48 HOURS AND loaded_at
GROUP BY ALL
