SELECT
    * EXCLUDE (delivery_id, loaded_at),
    loaded_at AS updated_at,
    CASE
        WHEN loaded_at IS NULL THEN 'kept'
        WHEN player_id IN (SELECT player_id FROM raw_players) THEN 'updated'
        ELSE 'inserted'
    END AS action
FROM ${player_states}
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY loaded_at DESC NULLS LAST) = 1
