SELECT '$1', 'accepted_range', '$2', count()
FROM $1
WHERE $2 < 0 OR ($2 > 100 AND suffix('$2', '_pct'))
