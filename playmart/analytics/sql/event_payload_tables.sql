WITH members AS (
    SELECT
        listed.*,
        present,
        json_extract(payload, '/' || field_name) AS value,
        json_type(value) AS type,
        value ->> '$' AS text
    FROM ${payload_fields} AS listed
    LEFT JOIN (SELECT event_name, true AS present, ${payload} AS payload FROM ${stg_game_events})
        USING (event_name)
), amounts AS (
    SELECT
        *,
        CASE
            WHEN kind = 'int' AND type IN ('BIGINT', 'UBIGINT') THEN try_cast(text AS BIGINT)
            WHEN kind = 'num' AND type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN text::DOUBLE
            WHEN kind = 'bool' AND type = 'BOOLEAN' THEN (text = 'true')::INT
            WHEN kind = 'text' AND type = 'VARCHAR' THEN length(text)
            WHEN kind = 'list' AND type = 'ARRAY'
                AND list_has_all(['VARCHAR'], json_type(value, '$[*]'))
                THEN json_array_length(value)
        END AS amount
    FROM members
)
SELECT
    event_name, field_name, count(present) AS events, count(amount) AS filled,
    ifnull(sum(amount), 0) AS total
FROM amounts
GROUP BY ALL
