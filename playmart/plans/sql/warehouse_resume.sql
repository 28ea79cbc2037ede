SELECT
    model,
    if(schema_name = 'staging' OR model IN ('dim_players', 'fct_sessions'), 1, 2) AS attempt,
    row_count
FROM ${warehouse_run}
