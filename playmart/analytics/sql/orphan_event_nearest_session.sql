WITH spans AS ${usable_sessions}, orphans AS (
    SELECT event_id, player_id, event_at, row_number() OVER () AS row_no
    FROM ${placed_events} AS event ANTI JOIN spans ON ${holds(spans, event)}
)
SELECT
    event_id, player_id, event_at, session_id,
    CASE
        WHEN event_at > session_end_at THEN 'after'
        WHEN event_at < session_start_at THEN 'before'
    END AS side,
    greatest(
        ${seconds_between(session_end_at, event_at)}, ${seconds_between(event_at, session_start_at)}
    ) AS gap_seconds
FROM orphans LEFT JOIN spans USING (player_id)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY gap_seconds, side, session_id) = 1
