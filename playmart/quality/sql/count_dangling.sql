SELECT '$1', 'relationships', '$2', count($2) FROM $1 ANTI JOIN $3 USING ($2)
