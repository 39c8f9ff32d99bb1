SELECT capability_domain, count(*) AS postings FROM ({{silver_build}}) GROUP BY ALL
