WITH gaps AS (
    SELECT *, created > lag(created) OVER vacancy + INTERVAL 720 HOURS AS after_gap
    FROM ({{silver_build}})
    WHERE job_id IS NOT NULL AND created IS NOT NULL
    WINDOW vacancy AS (PARTITION BY company_clean, title_clean, city ORDER BY created, job_id)
)
SELECT first(job_id ORDER BY created, job_id) AS first_job_id, last(job_id ORDER BY created, job_id) AS last_job_id,
    company_clean, title_clean, city, min(created) AS first_created, max(created) AS last_created, count(*) AS postings
FROM (
    SELECT *, count(*) FILTER (after_gap) OVER vacancy AS chain_no
    FROM gaps
    WINDOW vacancy AS (PARTITION BY company_clean, title_clean, city ORDER BY created, job_id)
)
GROUP BY company_clean, title_clean, city, chain_no
HAVING postings > 1
