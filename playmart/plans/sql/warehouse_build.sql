WITH failing AS MATERIALIZED (
    SELECT relation, check_name FROM ${warehouse_check_results} WHERE failures > 0
), relations AS (
    SELECT model AS relation, row_count FROM ${warehouse_run}
    UNION ALL SELECT 'raw_players', count() FROM raw_players
    UNION ALL SELECT 'raw_sessions', count() FROM raw_sessions
    UNION ALL SELECT 'raw_game_events', count() FROM raw_game_events
), skipped_views AS (
    SELECT replace(relation, 'raw_', 'stg_') AS relation FROM failing WHERE relation ^@ 'raw_'
), unsound_views AS (
    FROM skipped_views UNION SELECT relation FROM failing WHERE relation ^@ 'stg_'
), skipped AS (
    FROM skipped_views
    UNION SELECT unnest(['fct_sessions', 'fct_game_events', 'funnel_sessions']) FROM unsound_views
    UNION SELECT unnest(['dim_players', 'daily_active_players', 'retention'])
    FROM unsound_views WHERE relation <> 'stg_game_events'
), outcomes AS (
    SELECT
        *,
        severity = 'error' AND relation IN (FROM skipped) AS is_skipped,
        (
            SELECT count() FROM failing
            WHERE failing.relation = relations.relation AND NOT (
                severity = 'error' AND check_name = 'relationships' AND failing.relation ^@ 'stg_'
                AND 'stg_players' IN (FROM skipped)
            )
        ) AS failed
    FROM relations, (VALUES ('error'), ('warn')) AS builds (severity)
)
SELECT
    severity,
    relation,
    CASE WHEN is_skipped THEN 'skipped' WHEN failed > 0 THEN 'failed' ELSE 'passed' END AS status,
    if(is_skipped, NULL, row_count) AS row_count,
    if(is_skipped, NULL, failed) AS failed_checks
FROM outcomes
