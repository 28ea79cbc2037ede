SELECT * FROM ${staged_events(raw_game_events)}
