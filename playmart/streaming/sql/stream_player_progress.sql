SELECT
    player_id,
    min(event_at) AS first_event_at,
    max(event_at) AS last_event_at,
    count(DISTINCT event_at::DATE) AS active_days,
    max(${int_field(chapter_id)}) FILTER (event_name = 'chapter_completed') AS highest_chapter,
    max(${int_field(score)}) FILTER (event_name = 'chapter_completed') AS best_score,
    any_value(game_version ORDER BY event_at DESC, game_version DESC) AS last_game_version
FROM ${placed_events}
GROUP BY player_id
