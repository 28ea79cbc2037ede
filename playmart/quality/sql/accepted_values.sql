-- The values that each coded column may take.
SELECT * FROM (VALUES
    ('platform', ['ps5', 'pc']),
    ('difficulty_selected', ['easy', 'normal', 'hard', 'grounded']),
    ('country_code', ['US', 'PL', 'DE', 'FR', 'ES', 'BY']),
    ('language_code', ['en', 'pl', 'de', 'fr', 'es', 'be']),
    ('event_name', (SELECT list(DISTINCT event_name) FROM ${payload_fields}))
) AS lists (column_name, accepted)
