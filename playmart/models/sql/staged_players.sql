SELECT
    * EXCLUDE (first_seen_at, country, language, difficulty_selected),
    ${read_time(first_seen_at)} AS first_seen_at,
    upper(country) AS country_code,
    lower(language) AS language_code,
    lower(difficulty_selected) AS difficulty_selected
FROM $1
