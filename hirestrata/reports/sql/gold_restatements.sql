WITH old_gold AS (
    WITH silver AS (SELECT * FROM ({{silver_build}}) WHERE extracted_at <= TIMESTAMP '2026-01-01')
    {{tech_mix}}
)
SELECT company_clean, capability_domain, year_month,
    CASE
        WHEN o.job_count IS NULL THEN 'added'
        WHEN o.job_count <> n.job_count THEN 'recounted'
        WHEN o.total_tech_jobs <> n.total_tech_jobs THEN 'diluted'
        WHEN o.tech_intensity_rank <> n.tech_intensity_rank THEN 'reranked'
    END AS change_kind,
    o.job_count AS old_job_count, n.job_count AS new_job_count,
    o.total_tech_jobs AS old_total_tech_jobs, n.total_tech_jobs AS new_total_tech_jobs,
    o.tech_intensity_rank AS old_intensity_rank, n.tech_intensity_rank AS new_intensity_rank
FROM ({{gold_company_tech_mix}}) n LEFT JOIN old_gold o USING (company_clean, capability_domain, year_month)
WHERE year_month < '2026-01' AND change_kind IS NOT NULL
