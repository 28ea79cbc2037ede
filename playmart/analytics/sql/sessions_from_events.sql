SELECT
    player_id, visit_no, started_at, ended_at, visit.events,
    EXISTS (
        FROM ${usable_sessions} AS span
        WHERE span.player_id = visit.player_id
            AND session_start_at <= ended_at AND started_at <= session_end_at
    ) AS recorded
FROM ${visits} AS visit
