SELECT DISTINCT player_id, ${week_of(session_date)} AS week_start FROM ${active_days}
