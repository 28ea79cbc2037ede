SELECT DISTINCT * FROM ${stg_game_events} WHERE event_id IS NOT NULL AND event_at IS NOT NULL
