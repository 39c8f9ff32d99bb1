-- The difference between Silver with and without the rows of February 2026.
WITH former AS ({{silver_build}}),
present AS (
    WITH incoming AS (
        SELECT * FROM raw_job_postings
        WHERE extracted_at > TIMESTAMP '2000-01-01' AND strftime(extracted_at, '%Y-%m') <> '2026-02'
    )
    {{refined}}
)
SELECT coalesce(p.job_id, f.job_id) AS job_id,
    CASE WHEN p.extracted_at IS NULL THEN 'removed' WHEN f.extracted_at IS NULL THEN 'recovered' ELSE 'replaced' END
        AS outcome,
    f.extracted_at AS old_extracted_at,
    p.extracted_at AS new_extracted_at,
    coalesce(p.company_clean, f.company_clean) AS company_clean,
    coalesce(p.capability_domain, f.capability_domain) AS capability_domain,
    if(p.extracted_at IS NULL, f.year_month, p.year_month) AS year_month
FROM former f FULL JOIN present p ON f.job_id IS NOT DISTINCT FROM p.job_id
WHERE f.extracted_at IS DISTINCT FROM p.extracted_at
