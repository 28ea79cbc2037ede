SELECT
    *,
    epoch(date_trunc('minute', session_end_at) - date_trunc('minute', session_start_at))::BIGINT
        // 60 AS session_duration_minutes
FROM (
    SELECT
        * EXCLUDE (session_start, session_end, platform),
        ${read_time(session_start)} AS session_start_at,
        ${read_time(session_end)} AS session_end_at,
        lower(platform) AS platform
    FROM $1
)
