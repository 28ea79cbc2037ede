SELECT '$1' AS relation, '$2' AS column_name, $2 AS value, count() AS n_records
FROM $1 JOIN ${accepted_values} AS lists ON lists.column_name = '$2'
WHERE NOT list_contains(accepted, $2)
GROUP BY $2
