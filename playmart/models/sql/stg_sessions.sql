SELECT * FROM ${staged_sessions(raw_sessions)}
