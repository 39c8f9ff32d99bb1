-- The census of the layers after one unbroken run.
WITH stored AS ({{silver_build}}),
delivered AS (SELECT * FROM raw_job_postings UNION ALL BY NAME SELECT * FROM ({{bronze_ingest}})),
silver AS ({{silver_after_run}})
SELECT 'bronze' AS layer, strftime(created, '%Y-%m') AS year_month, count(*) AS row_count,
    count(DISTINCT job_id) AS postings
FROM delivered GROUP BY ALL
UNION ALL
SELECT 'silver', year_month, count(*), count(DISTINCT job_id) FROM silver GROUP BY ALL
UNION ALL
SELECT 'gold', year_month, count(*), sum(job_count)::BIGINT FROM ({{tech_mix}}) GROUP BY ALL
