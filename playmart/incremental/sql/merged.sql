-- A raw table after the last delivery of each id has replaced the rows with that id.
SELECT * FROM $1 ANTI JOIN $2 USING ($3)
UNION ALL
SELECT * EXCLUDE (delivery_id, loaded_at)
FROM $2
WHERE $3 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY $3 ORDER BY loaded_at DESC, delivery_id DESC) = 1
