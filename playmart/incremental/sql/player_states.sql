-- Each player's least raw row, without a load, and their last delivery in each load.
SELECT DISTINCT ON (player_id, loaded_at) *
FROM (FROM ${stg_players} UNION ALL BY NAME FROM ${staged_players(player_deliveries)})
WHERE player_id IS NOT NULL
ORDER BY delivery_id DESC, country_code, language_code, difficulty_selected, first_seen_at
