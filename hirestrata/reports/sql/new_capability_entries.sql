WITH gold AS ({{dated_gold}})
SELECT company_clean, e.capability_domain, e.year_month AS entry_month,
    (sum(g.job_count) FILTER (g.year_month < e.year_month))::BIGINT AS earlier_jobs,
    e.job_count AS entry_jobs,
    coalesce(sum(g.job_count) FILTER (
        g.capability_domain = e.capability_domain AND date_diff('month', e.first_day, g.first_day) BETWEEN 1 AND 3
    ), 0)::BIGINT AS follow_up_jobs
FROM (SELECT * FROM gold QUALIFY year_month = min(year_month) OVER (PARTITION BY company_clean, capability_domain)) e
JOIN gold g USING (company_clean)
GROUP BY ALL
HAVING earlier_jobs > 0
