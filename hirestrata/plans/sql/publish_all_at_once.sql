WITH rebuilt AS ({{silver_build}}),
seen AS (
    SELECT 'after' AS phase, * FROM rebuilt
    UNION ALL
    SELECT unnest(['before', 'failed']), * FROM rebuilt WHERE extracted_at <= TIMESTAMP '2026-01-15'
)
SELECT 'silver' AS layer, phase, year_month, count(*) AS row_count, count(DISTINCT job_id) AS postings
FROM seen GROUP BY ALL
UNION ALL
SELECT 'gold', phase, year_month, count(DISTINCT (company_clean, capability_domain)), count(*)
FROM seen WHERE {{is_tech}} GROUP BY ALL
