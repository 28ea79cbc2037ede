SELECT
    '$1' AS relation,
    '$2' AS column_name,
    count() AS row_count,
    count() - count($2) AS nulls,
    count() FILTER ($2 = '') AS empty,
    count() FILTER ($2 <> trim($2, ' ')) AS padded,
    max(length($2))::INT AS longest,
    if($3 IS NULL, NULL, count() FILTER (length($2) > $3)) AS too_wide,
    if($4, count($2) FILTER (${read_time($2)} IS NULL), NULL) AS unreadable
FROM $1
