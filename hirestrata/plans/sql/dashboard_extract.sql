WITH gold AS ({{gold_company_tech_mix}})
SELECT view_name, capability_domain, year_month, shown_company AS company_clean,
    sum(job_count)::BIGINT AS total_jobs, count(DISTINCT company) AS companies
FROM (
    SELECT view_name, capability_domain, job_count, company_clean AS company,
        if(view_name = 'trend', year_month, NULL) AS year_month,
        if(view_name = 'company', company_clean, NULL) AS shown_company
    FROM (SELECT *, unnest(['total', 'trend', 'company']) AS view_name FROM gold)
)
GROUP BY ALL
