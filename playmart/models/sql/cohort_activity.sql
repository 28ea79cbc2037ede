SELECT DISTINCT
    player_id, first_seen_at::DATE AS cohort_date, country_code, difficulty_selected, session_date,
    session_date - cohort_date AS days_since_cohort
FROM ${stg_players} JOIN ${active_days} USING (player_id)
WHERE days_since_cohort >= 0
