WITH entries AS (
    SELECT DISTINCT ON (chapter_id, platform, player_id)
        ${int_field(chapter_id)} AS chapter_id,
        platform,
        player_id,
        ${int_field(score)} AS best_score,
        event_at AS achieved_at
    FROM ${placed_events}
    WHERE event_name = 'chapter_completed' AND chapter_id IS NOT NULL AND best_score IS NOT NULL
    ORDER BY best_score DESC, achieved_at
)
SELECT
    chapter_id,
    platform,
    row_number() OVER (board ORDER BY best_score DESC, achieved_at, player_id)::INT AS place,
    player_id,
    best_score,
    achieved_at,
    count() OVER board AS board_players
FROM entries
WINDOW board AS (PARTITION BY chapter_id, platform)
QUALIFY place <= 10
