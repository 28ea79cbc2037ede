SELECT * FROM ${source_checks}
UNION ALL SELECT 'raw_sessions', 'no_overlap', 'player_id', count() FROM ${sessions_no_overlap}
UNION ALL SELECT * FROM ${staging_checks}
UNION ALL SELECT * FROM ${core_mart_checks}
UNION ALL SELECT * FROM ${analytics_mart_checks}
