SELECT
    * EXCLUDE (seen),
    (seen['game_started'] IS NOT NULL)::INT AS has_game_started,
    (seen['chapter_started'] IS NOT NULL)::INT AS has_chapter_started,
    (seen['checkpoint_reached'] IS NOT NULL)::INT AS has_checkpoint_reached,
    (seen['chapter_completed'] IS NOT NULL)::INT AS has_chapter_completed,
    (seen['game_closed'] IS NOT NULL)::INT AS has_game_closed,
    ifnull(seen['game_started'], 0)::BIGINT AS game_started_count,
    ifnull(seen['chapter_started'], 0)::BIGINT AS chapters_started_count,
    ifnull(seen['checkpoint_reached'], 0)::BIGINT AS checkpoints_reached_count,
    ifnull(seen['chapter_completed'], 0)::BIGINT AS chapters_completed_count
FROM (
    SELECT span.*, histogram(event_name) AS seen
    FROM ${stg_sessions} AS span
    LEFT JOIN ${stg_game_events} AS event ON ${holds(span, event)}
    GROUP BY ALL
)
