WITH tables (source_table, widths) AS (
    VALUES
        ('raw_players', [255, NULL, 10, 10, 20]),
        ('raw_sessions', [255, 255, NULL, NULL, 10]),
        ('raw_game_events', [255, NULL, 255, 100, 10, 20, NULL])
), split AS (
    SELECT
        *,
        if(suffix(line, chr(13)), substr(line, 1, length(line) - 1), line) AS record,
        regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^",]*)', 1) AS tokens
    FROM csv_lines LEFT JOIN tables USING (source_table)
), unquoted AS (
    SELECT
        *,
        [if(token ^@ '"', replace(token[2:-2], '""', '"'), nullif(token, '')) FOR token IN tokens]
            AS fields
    FROM split
)
SELECT
    line_id,
    source_table,
    CASE
        WHEN widths IS NULL THEN 'unknown_table'
        WHEN line_no = 1 THEN 'header'
        WHEN record = '' THEN 'blank'
        WHEN array_to_string(tokens, ',') <> record THEN 'bad_quotes'
        WHEN len(tokens) <> len(widths) THEN 'bad_field_count'
        WHEN list_bool_or([length(pair[1]) > pair[2] FOR pair IN list_zip(fields, widths)])
            THEN 'too_long'
        ELSE 'loaded'
    END AS status,
    if(status = 'loaded', fields, NULL) AS fields
FROM unquoted
