SELECT
    '$1' AS relation, $2 AS id_value, count() AS n_records, count(DISTINCT whole_row) AS n_variants
FROM $1 AS whole_row
WHERE $2 IS NOT NULL
GROUP BY $2
HAVING count() > 1
