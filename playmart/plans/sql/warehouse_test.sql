SELECT
    relation,
    count() AS checks,
    count() FILTER (failures > 0) AS failed_checks,
    sum(failures)::BIGINT AS failures,
    sum(failures) = 0 AS passed
FROM ${warehouse_check_results}
GROUP BY relation
