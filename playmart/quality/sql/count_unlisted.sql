SELECT '$1', 'accepted_values', '$2', count() FROM ${unlisted($1, $2)}
