WITH player_days (player_id, session_date, platform, ids, minutes) AS (
    SELECT player_id, session_start_at::DATE, platform, count(DISTINCT session_id),
        sum(session_duration_minutes)
    FROM ${stg_sessions}
    GROUP BY ALL
)
SELECT
    * EXCLUDE (mean_ids, mean_minutes),
    ${two_decimals(mean_ids)} AS avg_sessions_per_player,
    ${two_decimals(mean_minutes)} AS avg_playtime_minutes_per_player
FROM (
    SELECT
        session_date, platform, country_code, difficulty_selected,
        count(DISTINCT player_id) AS active_players,
        sum(ids)::BIGINT AS total_sessions,
        sum(minutes)::BIGINT AS total_playtime_minutes,
        mean(ids) AS mean_ids,
        mean(minutes) AS mean_minutes
    FROM player_days LEFT JOIN ${stg_players} USING (player_id)
    GROUP BY ALL
)
