SELECT * FROM ${staged_players(raw_players)}
