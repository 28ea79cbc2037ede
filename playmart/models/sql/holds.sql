$1.player_id = $2.player_id AND $2.event_at BETWEEN $1.session_start_at AND $1.session_end_at
