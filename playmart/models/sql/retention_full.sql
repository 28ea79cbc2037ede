WITH cohorts AS (
    SELECT
        first_seen_at::DATE AS cohort_date, country_code, difficulty_selected,
        count(DISTINCT player_id) AS cohort_size
    FROM ${stg_players}
    WHERE player_id IS NOT NULL AND first_seen_at IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT
        cohort_date, country_code, difficulty_selected, days_since_cohort,
        count(player_id) AS active_players
    FROM (FROM ${cohort_activity} UNION ALL BY NAME SELECT *, 0 AS days_since_cohort FROM cohorts)
    GROUP BY ALL
), sized AS (
    SELECT days.*, cohort_size, 100 * active_players / cohort_size AS share
    FROM days JOIN cohorts
        ON days.cohort_date = cohorts.cohort_date
        AND days.country_code IS NOT DISTINCT FROM cohorts.country_code
        AND days.difficulty_selected IS NOT DISTINCT FROM cohorts.difficulty_selected
)
SELECT * EXCLUDE (share), ${two_decimals(share)} AS retention_rate_pct FROM sized
