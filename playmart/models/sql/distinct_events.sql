SELECT *, ${payload} AS payload FROM (SELECT DISTINCT * FROM ${stg_game_events})
