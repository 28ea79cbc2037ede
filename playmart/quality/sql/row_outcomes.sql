-- The rows of a table with a column flaw, each with its outcome so far as the table alone tells it.
SELECT
    player_id,
    CASE
        WHEN flaw IS NOT NULL THEN flaw
        WHEN count(DISTINCT whole_row) OVER (PARTITION BY flaw, $2) > 1 THEN 'conflicting_id'
        WHEN row_number() OVER (PARTITION BY flaw, $2) > 1 THEN 'copy'
        ELSE 'clean'
    END AS outcome
FROM $1 AS whole_row
