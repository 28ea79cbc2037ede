WITH sent AS (
    SELECT
        *,
        event_name = 'game_closed' AND ${text_field(reason)} = 'crash' AS crashed,
        if(event_name = 'game_started', ${int_field(load_time_ms)}, NULL) AS load_time
    FROM ${distinct_events}
)
SELECT
    game_version,
    platform,
    count(DISTINCT player_id) AS players,
    count() FILTER (event_name = 'game_started') AS launches,
    count() FILTER (event_name = 'game_closed') AS closes,
    count() FILTER (crashed) AS crashes,
    crashes / nullif(closes, 0) AS crash_rate,
    1 - count(DISTINCT player_id) FILTER (crashed) / nullif(players, 0) AS crash_free_share,
    list(load_time ORDER BY load_time)[(count(load_time) * 50 + 99) // 100] AS load_p50_ms,
    list(load_time ORDER BY load_time)[(count(load_time) * 95 + 99) // 100] AS load_p95_ms
FROM sent
GROUP BY game_version, platform
