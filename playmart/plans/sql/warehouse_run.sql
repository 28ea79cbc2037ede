SELECT * FROM (
    SELECT 'stg_players', 'staging', 'view', count() FROM ${stg_players}
    UNION ALL SELECT 'stg_sessions', 'staging', 'view', count() FROM ${stg_sessions}
    UNION ALL SELECT 'stg_game_events', 'staging', 'view', count() FROM ${stg_game_events}
    UNION ALL SELECT 'dim_players', 'marts', 'table', count() FROM ${dim_players}
    UNION ALL SELECT 'fct_sessions', 'marts', 'table', count() FROM ${fct_sessions}
    UNION ALL SELECT 'fct_game_events', 'marts', 'table', count() FROM ${fct_game_events}
    UNION ALL SELECT 'daily_active_players', 'marts', 'table', count() FROM ${daily_active_players}
    UNION ALL SELECT 'funnel_sessions', 'marts', 'table', count() FROM ${funnel_sessions}
    UNION ALL SELECT 'retention', 'marts', 'table', count() FROM ${retention}
) AS models (model, schema_name, "materialized", row_count)
