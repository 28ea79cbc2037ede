WITH changes AS (
    SELECT *, [country_code, language_code, difficulty_selected] AS state
    FROM ${player_states}
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY player_id ORDER BY loaded_at NULLS FIRST)
)
SELECT
    player_id,
    row_number() OVER in_order::INT AS version_no,
    country_code, language_code, difficulty_selected,
    loaded_at AS valid_from,
    lead(loaded_at) OVER in_order AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY player_id ORDER BY loaded_at NULLS FIRST)
