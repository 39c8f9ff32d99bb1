SELECT year_month, capability_domain, job_count, tech_share
FROM ({{gold_company_tech_mix}})
WHERE company_clean = 'quorvexa systems'
