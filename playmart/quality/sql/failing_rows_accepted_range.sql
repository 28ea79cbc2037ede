WITH measures AS (
    SELECT
        'dim_players' AS relation,
        player_id AS row_id,
        COLUMNS('^(total_|avg_|active_days|days_since_)')::DOUBLE
    FROM ${dim_players}
    UNION ALL BY NAME
    SELECT 'stg_sessions' AS relation, session_id AS row_id, COLUMNS('duration')::DOUBLE
    FROM ${stg_sessions}
)
SELECT relation, column_name, row_id, value
FROM (UNPIVOT measures ON COLUMNS(* EXCLUDE (relation, row_id)) INTO NAME column_name VALUE value)
WHERE value < 0
