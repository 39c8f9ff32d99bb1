SELECT capability_domain, year_month, count(*) AS companies, total_jobs,
    sum((job_count / total_jobs) ** 2) AS concentration,
    sum(job_count) FILTER (place <= 5) / total_jobs AS top_five_share,
    min(place) FILTER (2 * running_jobs >= total_jobs) AS companies_for_half
FROM (
    SELECT *, (sum(job_count) OVER (PARTITION BY capability_domain, year_month))::BIGINT AS total_jobs,
        row_number() OVER from_largest AS place, sum(job_count) OVER from_largest AS running_jobs
    FROM ({{gold_company_tech_mix}})
    WINDOW from_largest AS (PARTITION BY capability_domain, year_month ORDER BY job_count DESC, company_clean)
)
GROUP BY capability_domain, year_month, total_jobs
