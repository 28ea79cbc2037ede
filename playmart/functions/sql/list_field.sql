CASE
    WHEN json_type(payload, '/$1') = 'ARRAY'
        AND list_has_all(['VARCHAR'], json_type(payload, '$.$1[*]'))
    THEN json_extract_string(payload, '$.$1[*]')
END
