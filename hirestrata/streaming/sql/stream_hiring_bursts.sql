WITH posted AS (
    SELECT DISTINCT {{standard_name}} AS company_clean, job_id, created
    FROM (SELECT *, company_name_searched AS raw_name FROM raw_job_postings)
    WHERE job_id IS NOT NULL AND created IS NOT NULL
),
gaps AS (
    SELECT *, created > lag(created) OVER (PARTITION BY company_clean ORDER BY created) + INTERVAL 168 HOURS AS after_gap
    FROM posted
)
SELECT company_clean, min(created) AS burst_start, max(created) AS burst_end, count(*) AS postings
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY company_clean ORDER BY created) AS burst_no FROM gaps)
GROUP BY company_clean, burst_no
