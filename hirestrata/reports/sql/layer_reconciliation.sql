SELECT year_month, count(in_bronze) AS bronze_rows, count(reason) AS dropped_rows, count(tech) AS silver_rows,
    count(*) FILTER (NOT tech) AS non_tech_rows, coalesce(sum(job_count), 0)::BIGINT AS gold_jobs
FROM (
    SELECT strftime(created, '%Y-%m') AS year_month, true AS in_bronze, reason FROM ({{bronze_verdicts}})
    UNION ALL BY NAME
    SELECT year_month, {{is_tech}} AS tech FROM ({{silver_build}})
    UNION ALL BY NAME
    SELECT year_month, job_count FROM ({{gold_company_tech_mix}})
)
GROUP BY year_month
