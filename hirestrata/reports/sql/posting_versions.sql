WITH sightings AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY job_id ORDER BY extracted_at) AS changed
    FROM (SELECT DISTINCT *, struct_pack(job_title, location, salary_min, salary_max) AS state FROM raw_job_postings)
    WHERE job_id IS NOT NULL
)
SELECT job_id, version_no, job_title, location, salary_min, salary_max, min(extracted_at) AS valid_from,
    lead(min(extracted_at)) OVER (PARTITION BY job_id ORDER BY version_no) AS valid_to, count(*) AS sightings
FROM (SELECT *, (sum(changed::INT) OVER (PARTITION BY job_id ORDER BY extracted_at))::INT AS version_no FROM sightings)
GROUP BY job_id, version_no, job_title, location, salary_min, salary_max
