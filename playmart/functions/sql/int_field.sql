CASE
    WHEN json_type(payload, '/$1') IN ('BIGINT', 'UBIGINT')
    THEN try_cast(payload ->> '$1' AS BIGINT)
END
