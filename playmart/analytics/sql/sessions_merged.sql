WITH usable AS ${usable_sessions}, openings AS (
    SELECT DISTINCT player_id, session_start_at AS span_start_at
    FROM usable
    WHERE NOT EXISTS (
        FROM usable AS earlier
        WHERE earlier.player_id = usable.player_id
            AND earlier.session_start_at < usable.session_start_at
            AND earlier.session_end_at >= usable.session_start_at
    )
), spans AS (
    SELECT
        usable.player_id,
        span_start_at,
        max(session_end_at) AS span_end_at,
        count() AS sessions,
        sum(${seconds_between(session_start_at, session_end_at)}) AS summed_seconds
    FROM usable
    ASOF JOIN openings
        ON usable.player_id = openings.player_id AND session_start_at >= span_start_at
    GROUP BY ALL
)
SELECT
    * EXCLUDE (summed_seconds),
    ${seconds_between(span_start_at, span_end_at)} AS span_seconds,
    summed_seconds
FROM spans
