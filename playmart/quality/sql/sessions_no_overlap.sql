SELECT player_id, session_id_1, session_id_2, s1_start, s1_end, s2_start, s2_end
FROM raw_sessions AS lesser (session_id_1, player_id, s1_start, s1_end)
JOIN raw_sessions AS greater (session_id_2, player_id, s2_start, s2_end) USING (player_id)
WHERE session_id_1 < session_id_2 AND s1_start < s2_end AND s2_start < s1_end
