WITH counted AS (
    SELECT span.*, pooled.*, total_events / session_duration_minutes AS pace
    FROM ${sessions_with_players} AS span, LATERAL (
        SELECT
            if(count() > 0, count(DISTINCT event_name), NULL) AS unique_event_types,
            min(event_at) AS first_event_at,
            max(event_at) AS last_event_at,
            count() AS total_events,
            count() FILTER (event_name = 'player_died') AS deaths_count,
            count() FILTER (event_name = 'enemy_killed') AS enemies_killed,
            count() FILTER (event_name = 'chapter_completed') AS chapters_completed
        FROM ${event_session_matches} AS pair
        WHERE pair.session_id = span.session_id
    ) AS pooled
)
SELECT
    * EXCLUDE (pace),
    if(session_duration_minutes > 0, ${two_decimals(pace)}, 0) AS events_per_minute
FROM counted
