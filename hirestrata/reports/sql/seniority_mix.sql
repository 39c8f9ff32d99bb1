SELECT *, postings / sum(postings) OVER (PARTITION BY company_clean, capability_domain) AS level_share,
    sum(postings) OVER (PARTITION BY capability_domain, seniority) / sum(postings) OVER (PARTITION BY capability_domain)
        AS market_level_share
FROM (SELECT company_clean, capability_domain, seniority, count(*) AS postings FROM ({{silver_build}}) GROUP BY ALL)
