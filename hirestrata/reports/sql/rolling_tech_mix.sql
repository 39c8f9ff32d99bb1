WITH gold AS ({{dated_gold}})
SELECT *, rolling_jobs / rolling_total AS rolling_share
FROM (
    SELECT m.company_clean, m.year_month, g.capability_domain, sum(g.job_count)::BIGINT AS rolling_jobs,
        (sum(sum(g.job_count)) OVER (PARTITION BY m.company_clean, m.year_month))::BIGINT AS rolling_total
    FROM (SELECT DISTINCT company_clean, year_month, first_day FROM gold) m
    JOIN gold g ON g.company_clean = m.company_clean AND date_diff('month', g.first_day, m.first_day) BETWEEN 0 AND 2
    GROUP BY m.company_clean, m.year_month, g.capability_domain
)
