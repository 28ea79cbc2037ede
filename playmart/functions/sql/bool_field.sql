CASE WHEN json_type(payload, '/$1') = 'BOOLEAN' THEN (payload ->> '$1')::BOOLEAN END
