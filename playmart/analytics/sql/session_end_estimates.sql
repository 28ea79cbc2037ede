WITH stops AS (
    SELECT player_id AS stopper, session_start_at AS stop_at FROM ${stg_sessions}
    UNION
    SELECT player_id, event_at FROM ${placed_events} WHERE event_name = 'game_closed'
)
SELECT
    flawed.*,
    CASE
        WHEN session_end_at IS NULL THEN 'no_end'
        WHEN session_end_at < session_start_at THEN 'ends_before_start'
        ELSE 'too_long'
    END AS problem,
    CASE WHEN ended_at IS NOT NULL THEN least(ended_at, (
        SELECT min(stop_at) FROM stops
        WHERE stopper = flawed.player_id AND stop_at > flawed.session_start_at
    )) END AS estimated_end_at
FROM (FROM ${stg_sessions} EXCEPT FROM ${usable_sessions}) AS flawed
LEFT JOIN ${visits} AS visit
    ON visit.player_id = flawed.player_id
    AND session_start_at BETWEEN started_at - INTERVAL 30 MINUTES AND ended_at
WHERE flawed.player_id IS NOT NULL AND session_start_at IS NOT NULL
