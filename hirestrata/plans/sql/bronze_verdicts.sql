-- Each Bronze row with the reason why Silver rejects it, or null.
SELECT *,
    CASE
        WHEN extracted_at <= TIMESTAMP '2000-01-01' THEN 'too_old'
        WHEN row_number() OVER (PARTITION BY job_id, extracted_at > TIMESTAMP '2000-01-01' ORDER BY extracted_at) > 1
            THEN 'repeat'
        WHEN job_title IS NULL THEN 'null_title'
        WHEN length(job_title) <= 3 THEN 'short_title'
    END AS reason
FROM raw_job_postings
