SELECT
    player.*,
    lifetime.*,
    DATE '2024-04-08' - first_seen_at::DATE AS days_since_first_seen,
    DATE '2024-04-08' - last_session_at::DATE AS days_since_last_session
FROM ${stg_players} AS player, LATERAL (
    SELECT
        mean(minutes) AS avg_session_duration_minutes,
        min(began) AS first_session_at,
        max(began) AS last_session_at,
        count() AS total_sessions,
        ifnull(sum(minutes), 0)::BIGINT AS total_playtime_minutes,
        count(DISTINCT began::DATE) AS active_days
    FROM ${stg_sessions} AS played (id, owner, began, ended, platform, minutes)
    WHERE owner = player.player_id
) AS lifetime
