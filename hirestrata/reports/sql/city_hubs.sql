SELECT capability_domain,
    (row_number() OVER (PARTITION BY capability_domain ORDER BY sum(jobs) DESC, city))::INT AS city_rank,
    city, sum(jobs)::BIGINT AS postings, count(*) AS companies,
    first(company_clean ORDER BY jobs DESC, company_clean) AS top_company
FROM (
    SELECT capability_domain, city, company_clean, count(*) AS jobs
    FROM ({{silver_build}})
    WHERE NOT is_remote AND city <> ''
    GROUP BY ALL
)
GROUP BY capability_domain, city
QUALIFY city_rank <= 10
