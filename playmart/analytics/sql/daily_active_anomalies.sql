WITH started AS (
    FROM ${stg_sessions} WHERE player_id IS NOT NULL AND session_start_at IS NOT NULL
), calendar AS (
    SELECT platform, DATE '2024-02-05' + unnest(range(63))::INT AS activity_date
    FROM (SELECT DISTINCT platform FROM started)
), counts AS (
    SELECT calendar.*, count(DISTINCT player_id) AS active_players
    FROM calendar LEFT JOIN started
        ON session_start_at::DATE = activity_date
        AND started.platform IS NOT DISTINCT FROM calendar.platform
    GROUP BY ALL
)
SELECT
    *,
    mean(active_players) OVER baseline AS baseline_mean,
    stddev_samp(active_players) OVER baseline AS baseline_stddev,
    abs(active_players - baseline_mean) > 3 * baseline_stddev + 1e-9 AS is_anomaly
FROM counts
WINDOW baseline AS (
    PARTITION BY platform ORDER BY activity_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING
)
QUALIFY activity_date >= DATE '2024-02-19'
