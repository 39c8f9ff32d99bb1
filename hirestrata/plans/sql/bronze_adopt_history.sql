WITH history AS (SELECT * FROM raw_job_postings),
after_batch AS ({{bronze_load_batch}}),
ingested AS (WITH raw_job_postings AS (SELECT * FROM after_batch) {{bronze_ingest}})
SELECT stage, strftime(extracted_at, '%Y-%m') AS extracted_month, count(*) AS row_count,
    count(DISTINCT job_id) AS postings, count(*) FILTER (job_id IS NULL) AS null_ids
FROM (
    SELECT 'history' AS stage, job_id, extracted_at FROM history
    UNION ALL SELECT unnest(['batch', 'pages']), job_id, extracted_at FROM after_batch
    UNION ALL SELECT 'pages', job_id, extracted_at FROM ingested
)
GROUP BY ALL
