WITH timed (relation, loaded_at, happened_at) AS (
    SELECT 'session_deliveries', loaded_at, session_end_at
    FROM ${staged_sessions(session_deliveries)}
    UNION ALL
    SELECT 'event_deliveries', loaded_at, event_at FROM ${staged_events(event_deliveries)}
), loads AS (
    SELECT
        relation,
        loaded_at,
        count() AS deliveries,
        count() FILTER (delay IS NULL) AS no_time,
        count() FILTER (delay < 0) AS from_future,
        count() FILTER (delay > 48) AS late,
        list(delay ORDER BY delay) FILTER (delay >= 0) AS delays,
        max(happened_at) FILTER (delay >= 0) AS newest_at
    FROM (SELECT *, ${seconds_between(happened_at, loaded_at)} / 3600 AS delay FROM timed)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (delays, newest_at),
    delays[(len(delays) * 50 + 99) // 100] AS p50_hours,
    delays[(len(delays) * 95 + 99) // 100] AS p95_hours,
    newest_at
FROM loads
