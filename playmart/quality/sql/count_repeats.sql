SELECT '$1', 'unique', '$2', count($2) FROM (SELECT $2 FROM $1 GROUP BY $2 HAVING count() > 1)
