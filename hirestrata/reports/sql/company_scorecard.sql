SELECT company_clean, count(*) AS postings,
    count(*) FILTER (capability_domain = 'data_ai') AS data_ai_jobs,
    count(*) FILTER (capability_domain = 'engineering') AS engineering_jobs,
    count(*) FILTER (capability_domain = 'cloud_infra') AS cloud_infra_jobs,
    count(*) FILTER (capability_domain = 'security') AS security_jobs,
    count(*) FILTER (capability_domain = 'networking') AS networking_jobs,
    count(*) FILTER (NOT {{is_tech}}) AS non_tech_jobs,
    count(*) FILTER (is_remote) / count(*) AS remote_share,
    count(DISTINCT city) FILTER (city <> '') AS cities,
    min(year_month) AS first_month, max(year_month) AS last_month
FROM ({{silver_build}})
GROUP BY company_clean
