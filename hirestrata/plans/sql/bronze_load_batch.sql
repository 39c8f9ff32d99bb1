SELECT * FROM raw_job_postings
UNION ALL BY NAME
SELECT * EXCLUDE (salary_is_predicted) FROM ({{unseen_batch}})
