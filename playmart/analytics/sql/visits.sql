WITH marked AS (
    SELECT
        player_id, event_at, event_name,
        event_at > lag(event_at) OVER in_time + INTERVAL 30 MINUTES AS after_gap
    FROM ${placed_events}
    WINDOW in_time AS (PARTITION BY player_id ORDER BY event_at)
), numbered AS (
    SELECT
        *,
        1 + count() FILTER (after_gap) OVER (PARTITION BY player_id ORDER BY event_at) AS visit_no
    FROM marked
)
SELECT
    player_id,
    visit_no,
    min(event_at) AS started_at,
    max(event_at) AS ended_at,
    count() AS events,
    count() FILTER (event_name = 'player_died') AS deaths,
    count() FILTER (event_name = 'enemy_killed') AS kills,
    count() FILTER (event_name = 'chapter_completed') AS chapters_completed
FROM numbered
GROUP BY ALL
