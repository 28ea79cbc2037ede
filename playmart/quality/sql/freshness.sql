SELECT
    '$1' AS relation,
    max($2) FILTER ($2 <= TIMESTAMP '2024-04-08') AS newest_at,
    count() FILTER ($2 > TIMESTAMP '2024-04-07' AND $2 <= TIMESTAMP '2024-04-08') AS rows_last_day,
    count() FILTER ($2 > TIMESTAMP '2024-03-31' AND $2 <= TIMESTAMP '2024-04-01')
        AS rows_week_before,
    count() FILTER ($2 > TIMESTAMP '2024-04-08') AS future_rows,
    CASE
        WHEN newest_at IS NULL OR newest_at < TIMESTAMP '2024-04-07' THEN 'stale'
        WHEN rows_last_day < rows_week_before / 2 THEN 'thin'
        ELSE 'fresh'
    END AS status
FROM ${$1}
