-- The ISO-8601 text in created as a UTC time.
CASE WHEN regexp_full_match(created, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?')
    THEN timezone('UTC', TRY_CAST(
        left(created, 10) || ' '
        || rpad(regexp_extract(created, '^.{11}([\d:]*)', 1) || CASE WHEN length(created) = 10 THEN '00:00:00' ELSE ':00' END, 8, '0')
        || regexp_extract(created, '\.\d+')
        || coalesce(nullif(regexp_extract(created, '^.{16}.*?([+-].*)$', 1), ''), '+00')
    AS TIMESTAMPTZ))
END
