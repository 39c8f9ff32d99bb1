SELECT capability_domain,
    (row_number() OVER (PARTITION BY capability_domain ORDER BY count(*) DESC, company_clean))::INT AS company_rank,
    company_clean, count(*) AS total_jobs
FROM ({{silver_build}})
WHERE {{is_tech}}
GROUP BY capability_domain, company_clean
QUALIFY company_rank <= 10
