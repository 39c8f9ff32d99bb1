WITH stored AS ({{silver_build}}),
incoming AS (SELECT * FROM ({{bronze_load_batch}}) WHERE extracted_at > TIMESTAMP '2000-01-01')
SELECT {{silver_labels}}, coalesce(extracted_at <= (SELECT max(extracted_at) FROM stored), false) AS was_late
FROM ({{refined}}) r
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.job_id IS NOT DISTINCT FROM r.job_id)
