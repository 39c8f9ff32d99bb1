SELECT * EXCLUDE (in_batch),
    CASE
        WHEN NOT in_batch THEN 'kept'
        WHEN count(*) OVER (PARTITION BY job_id) > 1 THEN 'updated'
        ELSE 'inserted'
    END AS outcome
FROM (
    SELECT *, false AS in_batch FROM raw_job_postings
    UNION ALL BY NAME
    SELECT * EXCLUDE (salary_is_predicted), true AS in_batch FROM ({{clean_batch}})
)
WHERE job_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY extracted_at DESC, in_batch) = 1
