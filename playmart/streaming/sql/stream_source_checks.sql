WITH delivered AS (
    SELECT
        *,
        EXISTS (FROM raw_players WHERE player_id = event.player_id) OR EXISTS (
            FROM player_deliveries
            WHERE player_id = event.player_id AND loaded_at <= event.loaded_at
        ) AS known
    FROM event_deliveries AS event
), verdicts AS (
    SELECT
        loaded_at,
        unnest([
            ('not_null', 'event_id', event_id IS NULL),
            ('not_null', 'event_time', event_time IS NULL),
            ('not_null', 'player_id', player_id IS NULL),
            ('not_null', 'event_name', event_name IS NULL),
            ('accepted_values', 'event_name', NOT ${is_listed(event_name)}),
            ('accepted_values', 'platform', NOT ${is_listed(platform)}),
            ('relationships', 'player_id', player_id IS NOT NULL AND NOT known)
        ]) AS verdict
    FROM delivered
)
SELECT
    loaded_at,
    verdict[1] AS check_name,
    verdict[2] AS column_name,
    count() AS checked_rows,
    count() FILTER (verdict[3]) AS failing_rows,
    failing_rows * 100 > checked_rows AS alert
FROM verdicts
GROUP BY loaded_at, check_name, column_name
