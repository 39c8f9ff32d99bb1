SELECT company_clean, year_month, lag(year_month) OVER history AS previous_month,
    lag(focus) OVER history AS previous_focus, focus, total_tech_jobs
FROM (
    SELECT company_clean, year_month, total_tech_jobs,
        string_agg(capability_domain, ',' ORDER BY capability_domain) AS focus
    FROM ({{dated_gold}})
    WHERE dominant_capability
    GROUP BY ALL
)
WINDOW history AS (PARTITION BY company_clean ORDER BY year_month)
QUALIFY focus <> previous_focus
