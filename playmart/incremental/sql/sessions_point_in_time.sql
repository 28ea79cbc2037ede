SELECT DISTINCT ON (span.delivery_id)
    span.delivery_id, session_id, span.player_id, session_start_at,
    country_code, difficulty_selected,
    state.loaded_at AS known_from,
    CASE
        WHEN state.loaded_at IS NOT NULL THEN 'delivery'
        WHEN state.player_id IS NOT NULL THEN 'raw'
        ELSE 'unknown'
    END AS origin
FROM ${staged_sessions(session_deliveries)} AS span
LEFT JOIN ${player_states} AS state
    ON state.player_id = span.player_id
    AND (state.loaded_at IS NULL OR state.loaded_at <= session_start_at)
ORDER BY known_from DESC NULLS LAST
