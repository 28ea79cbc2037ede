WITH deaths AS (
    SELECT
        player_id,
        ${int_field(chapter_id)} AS chapter_id,
        ${text_field(location)} AS location,
        ${text_field(death_reason)} AS reason
    FROM ${distinct_events}
    WHERE event_name = 'player_died' AND chapter_id IS NOT NULL AND location IS NOT NULL
)
SELECT
    chapter_id,
    row_number() OVER (PARTITION BY chapter_id ORDER BY count() DESC, location)::INT AS place,
    location,
    count() AS deaths,
    count(DISTINCT player_id) AS players,
    count() / sum(count()) OVER (PARTITION BY chapter_id) AS share,
    first(reason ORDER BY frequency DESC, reason) AS top_reason
FROM (
    SELECT *, count(reason) OVER (PARTITION BY chapter_id, location, reason) AS frequency
    FROM deaths
)
GROUP BY chapter_id, location
QUALIFY place <= 3
