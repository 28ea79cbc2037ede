WITH marks AS (SELECT player_id, event_at, event_name FROM ${placed_events})
SELECT
    death.player_id,
    min(death.event_at) AS first_death_at,
    max(death.event_at) AS last_death_at,
    count() AS deaths,
    progress.event_at AS resolved_at
FROM (FROM marks WHERE event_name = 'player_died') AS death
ASOF LEFT JOIN (
    FROM marks WHERE event_name IN ('checkpoint_reached', 'chapter_completed')
) AS progress ON death.player_id = progress.player_id AND death.event_at <= progress.event_at
GROUP BY death.player_id, progress.event_at
HAVING deaths >= 3
