SELECT year_month, capability_domain, sum(job_count)::BIGINT AS total_jobs, count(*) AS hiring_companies,
    count(*) FILTER (dominant_capability) AS focused_companies
FROM ({{gold_company_tech_mix}})
GROUP BY ALL
