WITH lasting AS (FROM ${usable_sessions} WHERE session_start_at < session_end_at)
SELECT one.*, count() - 1 AS overlapping_sessions
FROM lasting AS one JOIN lasting AS other
    ON one.player_id = other.player_id
    AND one.session_start_at < other.session_end_at
    AND other.session_start_at < one.session_end_at
GROUP BY ALL
HAVING count() > 1
