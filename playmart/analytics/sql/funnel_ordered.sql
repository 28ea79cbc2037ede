WITH marks AS (SELECT player_id, event_at, event_name FROM ${stg_game_events}),
    step_0 AS ${usable_sessions},
    step_1 AS (SELECT *, ${next_step(game_started, session_start_at)} AS at_1 FROM step_0 AS span),
    step_2 AS (SELECT *, ${next_step(chapter_started, at_1)} AS at_2 FROM step_1 AS span),
    step_3 AS (SELECT *, ${next_step(checkpoint_reached, at_2)} AS at_3 FROM step_2 AS span),
    step_4 AS (SELECT *, ${next_step(chapter_completed, at_3)} AS at_4 FROM step_3 AS span),
    step_5 AS (SELECT *, ${next_step(game_closed, at_4)} AS at_5 FROM step_4 AS span),
    legs AS (
        SELECT
            session_start_at::DATE AS session_date,
            platform,
            unnest([1, 2, 3, 4, 5]) AS step_no,
            unnest([
                'game_started', 'chapter_started', 'checkpoint_reached', 'chapter_completed',
                'game_closed'
            ]) AS step_name,
            unnest([session_start_at, at_1, at_2, at_3, at_4]) AS departed,
            unnest([at_1, at_2, at_3, at_4, at_5]) AS arrived
        FROM step_5
    )
SELECT
    session_date, platform, step_no, step_name,
    count(arrived) AS sessions,
    count(arrived) / nullif(count(departed), 0) AS conversion,
    mean(${seconds_between(departed, arrived)}) AS avg_seconds
FROM legs
GROUP BY ALL
