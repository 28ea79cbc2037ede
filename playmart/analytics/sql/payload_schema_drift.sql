WITH parsed AS (
    SELECT *, ${payload} AS payload, count() OVER (PARTITION BY event_name, game_version) AS sent
    FROM ${stg_game_events}
), entries AS (
    SELECT
        event_name, game_version, sent, field_name,
        CASE json_type(member)
            WHEN 'VARCHAR' THEN 'string'
            WHEN 'BIGINT' THEN 'number'
            WHEN 'UBIGINT' THEN 'number'
            WHEN 'DOUBLE' THEN 'number'
            ELSE lower(json_type(member))
        END AS json_type
    FROM (
        SELECT
            *,
            unnest(json_keys(payload)) AS field_name,
            unnest(json_extract(payload, '$.*')) AS member
        FROM parsed
    )
    UNION ALL
    SELECT event_name, game_version, sent, NULL, if(properties IS NULL, 'absent', 'invalid')
    FROM parsed
    WHERE payload IS NULL
)
SELECT
    event_name, game_version, field_name, json_type,
    count() AS events,
    count() / any_value(sent) AS share,
    count(kind) > 0 AS documented
FROM entries LEFT JOIN ${payload_fields} USING (event_name, field_name)
GROUP BY ALL
