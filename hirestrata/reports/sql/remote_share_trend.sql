SELECT capability_domain, year_month, count(*) AS postings, count(*) FILTER (is_remote) AS remote_postings,
    remote_postings / postings AS remote_share, count(DISTINCT company_clean) FILTER (is_remote) AS remote_companies
FROM ({{silver_build}})
GROUP BY capability_domain, year_month
