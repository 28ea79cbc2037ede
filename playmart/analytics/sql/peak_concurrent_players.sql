WITH hourly AS (
    SELECT
        *,
        unnest(range(date_trunc('hour', session_start_at), session_end_at, INTERVAL 1 HOUR))
            AS hour_start
    FROM ${usable_sessions}
    WHERE session_start_at < session_end_at
), instants AS (
    SELECT DISTINCT platform, hour_start, greatest(hour_start, session_start_at) AS instant
    FROM hourly
), levels AS (
    SELECT
        instants.*,
        count(DISTINCT player_id) FILTER (session_start_at <= instant AND instant < session_end_at)
            AS online,
        count(DISTINCT player_id) AS players
    FROM instants JOIN hourly
        ON instants.hour_start = hourly.hour_start
        AND instants.platform IS NOT DISTINCT FROM hourly.platform
    GROUP BY ALL
)
SELECT DISTINCT ON (platform, hour_start)
    platform, hour_start, online AS peak_players, instant AS peak_at, players
FROM levels
ORDER BY online DESC, instant
