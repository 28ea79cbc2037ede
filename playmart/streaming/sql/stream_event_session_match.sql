SELECT
    event.delivery_id AS event_delivery_id,
    span.delivery_id AS session_delivery_id,
    event_id, event.player_id, event_at, session_id
FROM ${staged_events(event_deliveries)} AS event
LEFT JOIN ${staged_sessions(session_deliveries)} AS span
    ON ${holds(span, event)}
    AND session_end_at <= session_start_at + INTERVAL 24 HOURS
    AND abs(${seconds_between(span.loaded_at, event.loaded_at)}) <= 72 * 3600
