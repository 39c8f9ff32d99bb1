SELECT capability_domain, count(*) AS total_jobs, count(*) / sum(count(*)) OVER () AS market_share,
    (rank() OVER (ORDER BY count(*) DESC))::INT AS demand_rank
FROM ({{silver_build}})
WHERE {{is_tech}}
GROUP BY capability_domain
