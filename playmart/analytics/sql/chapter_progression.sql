WITH attempts AS (
    SELECT
        player_id,
        ${int_field(chapter_id)} AS chapter_id,
        bool_or(event_name = 'chapter_completed') AS completed,
        count() FILTER (event_name = 'player_died') AS deaths
    FROM ${distinct_events}
    WHERE player_id IS NOT NULL AND chapter_id IS NOT NULL
    GROUP BY ALL
    HAVING bool_or(event_name = 'chapter_started')
), furthest AS (
    SELECT player_id, max(chapter_id) AS last_started FROM attempts GROUP BY ALL
)
SELECT
    difficulty_selected,
    chapter_id,
    count() AS players_started,
    count() FILTER (completed) AS players_completed,
    sum(deaths)::BIGINT AS deaths,
    count() FILTER (NOT completed AND chapter_id = last_started) AS players_stopped,
    mean(completed::INT) AS completion_rate
FROM attempts
JOIN furthest USING (player_id)
LEFT JOIN (SELECT DISTINCT player_id, difficulty_selected FROM ${stg_players}) USING (player_id)
GROUP BY ALL
