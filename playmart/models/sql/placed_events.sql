SELECT * FROM ${distinct_events} WHERE player_id IS NOT NULL AND event_at IS NOT NULL
