WITH marks AS (FROM ${placed_events} WHERE event_at::DATE <= DATE '2024-04-07')
SELECT
    closing.game_version,
    reason,
    count() AS closes,
    count() FILTER (launch.event_at <= closing.event_at + INTERVAL 30 MINUTES) / count()
        AS soon_back_rate,
    count() FILTER (judged) AS judged_closes,
    count() FILTER (judged AND (launch.event_at <= closing.event_at + INTERVAL 14 DAYS) IS NOT TRUE)
        / nullif(judged_closes, 0) AS never_back_rate
FROM (
    SELECT *, ${text_field(reason)} AS reason, event_at::DATE <= DATE '2024-03-24' AS judged
    FROM marks
    WHERE event_name = 'game_closed'
) AS closing
ASOF LEFT JOIN (FROM marks WHERE event_name = 'game_started') AS launch
    ON closing.player_id = launch.player_id AND closing.event_at < launch.event_at
GROUP BY ALL
