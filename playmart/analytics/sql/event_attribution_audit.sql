WITH spans AS (
    SELECT DISTINCT * FROM ${stg_sessions}
), held AS (
    SELECT player_id, event_at, (SELECT count() FROM spans WHERE ${holds(spans, event)}) AS holders
    FROM ${stg_game_events} AS event
), outcomes AS (
    SELECT
        event_at::DATE AS event_date,
        CASE
            WHEN event_at IS NULL THEN 'no_time'
            WHEN player_id IS NULL THEN 'no_player_id'
            WHEN holders > 1 THEN 'several_sessions'
            WHEN holders = 1 THEN 'one_session'
            WHEN player_id IN (SELECT player_id FROM spans) THEN 'outside_sessions'
            ELSE 'no_sessions'
        END AS outcome,
        count() AS events,
        count(DISTINCT player_id) AS players
    FROM held
    GROUP BY 1, 2
)
SELECT *, events / sum(events) OVER (PARTITION BY event_date) AS share FROM outcomes
