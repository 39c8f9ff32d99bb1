WITH stored AS (SELECT * FROM ({{silver_build}}) WHERE extracted_at <= TIMESTAMP '2026-01-01'),
delivered AS (SELECT * FROM raw_job_postings)
SELECT run_no, {{silver_labels}} FROM ({{silver_after_run}})
