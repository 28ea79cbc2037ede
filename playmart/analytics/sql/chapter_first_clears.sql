WITH begun AS (
    SELECT *, min(event_at) FILTER (event_name = 'chapter_started') OVER attempt AS started_at
    FROM (SELECT *, ${int_field(chapter_id)} AS chapter_id FROM ${placed_events})
    WHERE chapter_id IS NOT NULL
    WINDOW attempt AS (PARTITION BY player_id, chapter_id)
), cleared AS (
    SELECT *, min(event_at) FILTER (event_name = 'chapter_completed') OVER attempt AS completed_at
    FROM begun
    WHERE event_at >= started_at
    WINDOW attempt AS (PARTITION BY player_id, chapter_id)
)
SELECT
    player_id, chapter_id, started_at, completed_at,
    ${seconds_between(started_at, completed_at)} AS elapsed_seconds,
    count() FILTER (event_name = 'chapter_started') AS starts,
    count() FILTER (event_name = 'player_died') AS deaths
FROM cleared
WHERE completed_at IS NULL OR event_at <= completed_at
GROUP BY ALL
