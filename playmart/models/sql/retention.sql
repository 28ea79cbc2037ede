WITH days AS (
    SELECT
        cohort_date, country_code, difficulty_selected, days_since_cohort, count() AS active_players
    FROM ${cohort_activity}
    GROUP BY ALL
), sized AS (
    SELECT
        *,
        arg_min(active_players, days_since_cohort) OVER cohort AS cohort_size,
        100 * active_players / cohort_size AS share
    FROM days
    WINDOW cohort AS (PARTITION BY cohort_date, country_code, difficulty_selected)
)
SELECT * EXCLUDE (share), ${two_decimals(share)} AS retention_rate_pct
FROM sized
WHERE ${two_decimals(share)} < 100
