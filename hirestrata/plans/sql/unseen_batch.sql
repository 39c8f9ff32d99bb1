-- The cleaned rows of posting_batch that Bronze lacks.
SELECT * FROM ({{clean_batch}}) b WHERE NOT EXISTS (SELECT 1 FROM raw_job_postings r WHERE r.job_id = b.job_id)
