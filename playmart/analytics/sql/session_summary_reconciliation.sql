WITH totals AS (
    SELECT
        span.*,
        max(${int_field(total_deaths)}) FILTER (closing) AS reported_deaths,
        count() FILTER (event_name = 'player_died') AS counted_deaths,
        max(${int_field(total_enemies_killed)}) FILTER (closing) AS reported_kills,
        count() FILTER (event_name = 'enemy_killed') AS counted_kills,
        max(${int_field(chapters_completed)}) FILTER (closing) AS reported_chapters,
        count() FILTER (event_name = 'chapter_completed') AS counted_chapters,
        bool_or(closing) AS closed
    FROM ${usable_sessions} AS span
    JOIN (SELECT *, event_name = 'game_closed' AS closing FROM ${placed_events}) AS event
        ON ${holds(span, event)}
    GROUP BY ALL
)
SELECT
    session_id, player_id, session_start_at, COLUMNS('reported_|counted_'),
    CASE
        WHEN reported_deaths > counted_deaths OR reported_kills > counted_kills
            OR reported_chapters > counted_chapters THEN 'lost'
        WHEN reported_deaths < counted_deaths OR reported_kills < counted_kills
            OR reported_chapters < counted_chapters THEN 'extra'
        WHEN reported_deaths IS NULL OR reported_kills IS NULL OR reported_chapters IS NULL
            THEN 'unknown'
        ELSE 'agrees'
    END AS status
FROM totals
WHERE closed
