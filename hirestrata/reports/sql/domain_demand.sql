SELECT capability_domain, count(*) AS total_jobs
FROM ({{silver_build}})
WHERE year_month = '2026-03' AND {{is_tech}}
GROUP BY ALL
