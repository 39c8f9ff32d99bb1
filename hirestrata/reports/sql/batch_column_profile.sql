WITH cells AS (
    SELECT *, value IS NOT NULL AND lower(value) <> 'nan' AS is_real
    FROM (
        SELECT * EXCLUDE (fetch_seq, extracted_at, salary_is_predicted)
            REPLACE (if(salary_min = 0, '0', salary_min::VARCHAR) AS salary_min,
                if(salary_max = 0, '0', salary_max::VARCHAR) AS salary_max)
        FROM posting_batch
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(is_real) AS total_rows, count(is_real) - count(value) AS null_rows,
    count(*) FILTER (lower(value) = 'nan') AS nan_rows,
    count(*) FILTER (trim(value, ' ') = '') AS blank_rows,
    count(DISTINCT value) FILTER (is_real) AS distinct_values,
    (max(length(value)) FILTER (is_real AND column_name NOT LIKE 'salary%'))::INT AS max_length
FROM (DESCRIBE posting_batch) LEFT JOIN cells USING (column_name)
WHERE column_type IN ('VARCHAR', 'DOUBLE')
GROUP BY column_name
