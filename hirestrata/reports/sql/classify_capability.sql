SELECT job_title, {{capability_label}} AS capability_domain, count(*) AS row_count
FROM (SELECT job_title, lower(job_title) AS title_clean FROM raw_job_postings WHERE job_title IS NOT NULL)
GROUP BY ALL
