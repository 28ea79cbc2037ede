WITH active AS ${active_days}, known AS ${stg_players}, openings AS (
    SELECT DISTINCT ON (player_id, day) player_id, event_at::DATE AS day, game_version, platform
    FROM ${stg_game_events}
    WHERE player_id IS NOT NULL AND game_version IS NOT NULL AND day <= DATE '2024-03-31'
    ORDER BY event_at, game_version, platform
), described AS (
    SELECT
        *,
        (SELECT min(country_code) FROM known WHERE player_id = played.player_id) AS country,
        day - (SELECT min(first_seen_at)::DATE FROM known WHERE player_id = played.player_id)
            AS tenure,
        (
            SELECT count() FROM active
            WHERE player_id = played.player_id AND day - session_date BETWEEN 1 AND 7
        ) AS recent,
        EXISTS (
            FROM active WHERE player_id = played.player_id AND session_date - day BETWEEN 1 AND 7
        )::INT AS retained
    FROM openings AS played
), grouped AS (
    SELECT
        *,
        dense_rank() OVER (
            ORDER BY day, platform, country, tenure >= 1, tenure >= 7, tenure >= 28,
                recent >= 1, recent >= 2, recent >= 4
        ) AS peers
    FROM described
), compared AS (
    SELECT
        contender,
        player_id,
        (game_version = contender)::INT AS has_version,
        has_version - mean(has_version) OVER contest AS dose,
        retained - mean(retained) OVER contest AS response
    FROM grouped JOIN (SELECT DISTINCT peers, game_version AS contender FROM grouped) USING (peers)
    WINDOW contest AS (PARTITION BY peers, contender)
    QUALIFY mean(has_version) OVER contest BETWEEN 0.02 AND 0.98
), slopes AS (
    SELECT
        contender,
        sum(has_version) AS days,
        sum(dose * dose) AS weight,
        sum(dose * response) / weight AS effect
    FROM compared
    GROUP BY contender
), misses AS (
    SELECT contender, sum(dose * (response - effect * dose) / weight) AS miss
    FROM compared JOIN slopes USING (contender)
    GROUP BY contender, player_id
)
SELECT
    versions.*,
    ifnull(days, 0)::BIGINT AS compared_player_days,
    effect,
    standard_error,
    effect - 1.96 * standard_error AS effect_low,
    effect + 1.96 * standard_error AS effect_high
FROM (
    SELECT game_version, count() AS player_days, mean(retained) AS retention_rate
    FROM grouped
    GROUP BY ALL
) AS versions
LEFT JOIN slopes ON contender = game_version
LEFT JOIN (
    SELECT contender, sqrt(sum(miss * miss)) AS standard_error FROM misses GROUP BY ALL
) USING (contender)
