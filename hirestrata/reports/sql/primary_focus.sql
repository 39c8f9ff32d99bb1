SELECT company_clean, capability_domain, job_count, tech_share
FROM ({{gold_company_tech_mix}})
WHERE year_month = '2026-03' AND dominant_capability
