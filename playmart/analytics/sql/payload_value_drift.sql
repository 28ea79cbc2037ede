WITH numbers AS (
    SELECT event_name, field_name, game_version, (payload ->> field_name)::DOUBLE AS value
    FROM ${distinct_events} JOIN ${payload_fields} USING (event_name)
    WHERE json_type(payload, '/' || field_name) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        AND (kind = 'num' OR kind = 'int' AND json_type(payload, '/' || field_name) <> 'DOUBLE'
            AND try_cast(payload ->> field_name AS BIGINT) IS NOT NULL)
), versions AS (
    SELECT DISTINCT event_name, field_name, game_version AS version FROM numbers
), curves AS (
    SELECT
        *,
        game_version IS NOT DISTINCT FROM version AS is_own,
        sum(is_own::INT) OVER (field ORDER BY value) / sum(is_own::INT) OVER field AS own_share,
        cume_dist() OVER (field ORDER BY value) AS overall_share
    FROM numbers JOIN versions USING (event_name, field_name)
    WINDOW field AS (PARTITION BY event_name, field_name, version)
)
SELECT
    event_name,
    field_name,
    version AS game_version,
    count() FILTER (is_own) AS observations,
    max(abs(own_share - overall_share)) AS distance
FROM curves
GROUP BY ALL
