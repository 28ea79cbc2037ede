CASE
    WHEN json_type(payload, '/$1') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    THEN (payload ->> '$1')::DOUBLE
END
