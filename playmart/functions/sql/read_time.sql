-- The wall clock that a text shows, or null if it is unreadable.
CASE
    WHEN starts_with(trim($1, ' '), '0000') THEN NULL
    WHEN regexp_full_match(
        trim($1, ' '),
        '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?'
    )
    THEN try_cast(regexp_replace(trim($1, ' '), 'Z|[+-]\d\d:\d\d', '') AS TIMESTAMP)
END
