-- levenshtein counts bytes, so the few characters beyond ASCII in a pair are first mapped to unused one-byte ones.
WITH tracked AS (
    SELECT DISTINCT {{standard_name}} AS tracked_name
    FROM (SELECT company_name AS raw_name FROM tracked_companies)
    WHERE tracked_name <> ''
),
pairs AS (
    SELECT *, regexp_replace(employer || tracked_name, '[\x00-\x7f]', '', 'g') AS wide,
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS narrow
    FROM (SELECT employer, count(*) AS postings FROM ({{silver_employers}}) GROUP BY ALL)
    JOIN tracked ON abs(length(employer) - length(tracked_name)) <= 2
    WHERE employer NOT IN (SELECT tracked_name FROM tracked)
)
SELECT employer, tracked_name,
    levenshtein(translate(employer, wide, narrow), translate(tracked_name, wide, narrow))::INT AS distance, postings
FROM pairs
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY employer ORDER BY distance, tracked_name) = 1
