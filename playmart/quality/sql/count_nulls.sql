SELECT '$1', 'not_null', '$2', count() - count($2) FROM $1
