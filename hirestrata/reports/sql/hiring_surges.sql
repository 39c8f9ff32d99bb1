WITH gold AS ({{dated_gold}})
SELECT *, 6 * total_tech_jobs / nullif(prior_jobs, 0) AS surge_ratio
FROM (
    SELECT m.company_clean, m.year_month, m.total_tech_jobs, coalesce(sum(g.job_count), 0)::BIGINT AS prior_jobs
    FROM (SELECT DISTINCT company_clean, year_month, first_day, total_tech_jobs FROM gold) m
    LEFT JOIN gold g
        ON g.company_clean = m.company_clean AND date_diff('month', g.first_day, m.first_day) BETWEEN 1 AND 6
    WHERE date_diff('month', (SELECT min(first_day) FROM gold), m.first_day) >= 6
    GROUP BY ALL
)
WHERE total_tech_jobs >= 5 AND 2 * total_tech_jobs >= prior_jobs
