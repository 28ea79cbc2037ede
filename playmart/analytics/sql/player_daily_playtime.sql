WITH pieces AS (
    SELECT
        player_id,
        midnight::DATE AS play_date,
        greatest(span_start_at, midnight) AS began,
        least(span_end_at, midnight + INTERVAL 1 DAY) AS ended
    FROM (
        SELECT
            *,
            unnest(range(span_start_at::DATE::TIMESTAMP, span_end_at, INTERVAL 1 DAY)) AS midnight
        FROM ${sessions_merged}
    )
), days AS (
    SELECT player_id, play_date, sum(${seconds_between(began, ended)}) AS play_seconds
    FROM pieces
    WHERE began < ended
    GROUP BY ALL
)
SELECT
    *,
    (
        SELECT count() FROM ${usable_sessions} AS span
        WHERE span.player_id = days.player_id AND session_start_at::DATE = play_date
    ) AS sessions_started
FROM days
