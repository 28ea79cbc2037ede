SELECT DISTINCT player_id, session_start_at::DATE AS session_date
FROM ${stg_sessions}
WHERE player_id IS NOT NULL AND session_start_at IS NOT NULL
