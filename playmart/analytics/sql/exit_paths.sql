SELECT
    path,
    count() AS players,
    count() FILTER (gone) AS players_gone,
    mean(gone::INT) AS gone_rate
FROM (
    SELECT
        array_to_string(list(event_name ORDER BY event_at, event_name)[-3:], ' > ') AS path,
        max(event_at)::DATE <= DATE '2024-03-24' AS gone
    FROM (SELECT DISTINCT player_id, event_at, event_name FROM ${placed_events})
    WHERE event_name <> 'game_closed' AND event_at::DATE <= DATE '2024-04-07'
    GROUP BY player_id
)
GROUP BY path
