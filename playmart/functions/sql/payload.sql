CASE
    WHEN NOT json_valid(properties) THEN NULL
    WHEN json_type(properties) = 'OBJECT' THEN properties::JSON
END
