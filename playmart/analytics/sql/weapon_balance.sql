SELECT
    weapon_type,
    weapon_name,
    count() AS kills,
    count(DISTINCT player_id) AS players,
    count() / sum(count()) OVER (PARTITION BY weapon_type) AS share_of_type,
    mean(${int_field(damage_dealt)}) AS avg_damage,
    median(${num_field(distance_meters)}) AS median_distance,
    mean(${bool_field(headshot)}::INT) AS headshot_rate,
    mean(${bool_field(stealth_kill)}::INT) AS stealth_rate
FROM (
    SELECT *, ${text_field(weapon_type)} AS weapon_type, ${text_field(weapon_name)} AS weapon_name
    FROM ${distinct_events}
    WHERE event_name = 'enemy_killed'
)
GROUP BY weapon_type, weapon_name
