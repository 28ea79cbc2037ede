SELECT
    * EXCLUDE (event_time, event_name, platform),
    ${read_time(event_time)} AS event_at,
    lower(event_name) AS event_name,
    lower(platform) AS platform
FROM $1
