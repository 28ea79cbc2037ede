SELECT * EXCLUDE (first_seen_at)
FROM ${stg_sessions}
LEFT JOIN ${stg_players} USING (player_id)
