WITH amounts AS (
    SELECT session_start_at::DATE AS session_date, count(DISTINCT session_id) AS staged_sessions
    FROM ${stg_sessions} GROUP BY ALL
    UNION ALL BY NAME
    SELECT session_start_at::DATE AS session_date, 1 AS fact_rows FROM ${sessions_with_players}
    UNION ALL BY NAME
    SELECT session_date, total_sessions AS daily_active_total FROM ${daily_active_players}
    UNION ALL BY NAME
    SELECT session_date, total_sessions AS funnel_total FROM ${funnel_sessions}
    UNION ALL BY NAME
    SELECT session_start_at::DATE AS session_date, total_events AS session_fact_events
    FROM ${fct_sessions}
    UNION ALL BY NAME
    SELECT session_start_at::DATE AS session_date, 1 AS event_fact_events
    FROM ${fct_game_events} WHERE session_start_at IS NOT NULL
)
SELECT
    *,
    staged_sessions = fact_rows AND fact_rows = daily_active_total AND fact_rows = funnel_total
        AS sessions_agree,
    session_fact_events = event_fact_events AS events_agree
FROM (
    SELECT session_date, coalesce(sum(COLUMNS(* EXCLUDE (session_date))), 0)::BIGINT
    FROM amounts
    GROUP BY session_date
)
