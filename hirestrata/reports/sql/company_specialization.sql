SELECT *, company_share / market_share AS specialization
FROM (
    SELECT *, jobs / sum(jobs) OVER (PARTITION BY company_clean, year_quarter) AS company_share,
        sum(jobs) OVER (PARTITION BY capability_domain, year_quarter) / sum(jobs) OVER (PARTITION BY year_quarter)
            AS market_share
    FROM (
        SELECT company_clean, capability_domain, year(first_day) || '-Q' || quarter(first_day) AS year_quarter,
            sum(job_count)::BIGINT AS jobs
        FROM ({{dated_gold}})
        GROUP BY ALL
    )
)
