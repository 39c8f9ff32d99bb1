WITH incoming AS (SELECT * FROM raw_job_postings WHERE extracted_at > TIMESTAMP '2000-01-01')
{{refined}}
