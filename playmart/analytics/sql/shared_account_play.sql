WITH spans AS (
    FROM ${usable_sessions} WHERE platform IN ('ps5', 'pc')
), stretches AS (
    SELECT player_id, began, lead(began) OVER (PARTITION BY player_id ORDER BY began) AS ended
    FROM (SELECT DISTINCT player_id, unnest([session_start_at, session_end_at]) AS began FROM spans)
), played AS (
    SELECT
        stretches.*,
        ${seconds_between(began, ended)} AS seconds,
        count(DISTINCT platform) > 1 AS shared
    FROM stretches JOIN spans
        ON spans.player_id = stretches.player_id
        AND session_start_at <= began AND ended <= session_end_at
    GROUP BY ALL
)
SELECT
    player_id,
    sum(seconds) AS play_seconds,
    sum(seconds) FILTER (shared) AS shared_seconds,
    min(began) FILTER (shared) AS first_shared_at,
    max(ended) FILTER (shared) AS last_shared_at
FROM played
GROUP BY player_id
HAVING bool_or(shared)
