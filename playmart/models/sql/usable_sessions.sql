SELECT DISTINCT *
FROM ${stg_sessions}
WHERE player_id IS NOT NULL
    AND session_end_at BETWEEN session_start_at AND session_start_at + INTERVAL 24 HOURS
