-- The Gold rows of the Silver rows in silver.
SELECT *,
    ((20000 * job_count + total_tech_jobs) // (2 * total_tech_jobs))::DOUBLE / 10000 AS tech_share,
    (rank() OVER by_count)::INT AS capability_rank,
    rank() OVER by_count = 1 AS dominant_capability,
    (dense_rank() OVER (PARTITION BY year_month ORDER BY total_tech_jobs DESC))::INT AS tech_intensity_rank
FROM (
    SELECT company_clean, capability_domain, year_month, count(*) AS job_count,
        (sum(count(*)) OVER (PARTITION BY company_clean, year_month))::BIGINT AS total_tech_jobs
    FROM silver
    WHERE {{is_tech}}
    GROUP BY company_clean, capability_domain, year_month
)
WINDOW by_count AS (PARTITION BY company_clean, year_month ORDER BY job_count DESC)
