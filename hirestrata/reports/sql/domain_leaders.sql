SELECT company_clean, job_count, tech_share
FROM ({{gold_company_tech_mix}})
WHERE year_month = '2026-03' AND capability_domain = 'data_ai'
