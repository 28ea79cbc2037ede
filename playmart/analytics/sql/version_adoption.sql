SELECT
    event_date, platform, game_version,
    count() AS players,
    count() / sum(count()) OVER (PARTITION BY event_date, platform) AS share
FROM (
    SELECT DISTINCT ON (player_id, event_date, platform) *, event_at::DATE AS event_date
    FROM ${placed_events}
    WHERE game_version IS NOT NULL
    ORDER BY event_at DESC, regexp_extract_all(game_version, '\d+')::DOUBLE[] DESC, game_version DESC
)
GROUP BY event_date, platform, game_version
