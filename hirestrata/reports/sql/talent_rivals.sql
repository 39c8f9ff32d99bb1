WITH RECURSIVE hiring AS (
    SELECT company_clean, [capability_domain, seniority, city] AS market,
        count(*) / sum(count(*)) OVER (PARTITION BY company_clean) AS of_company,
        count(*) / sum(count(*)) OVER (PARTITION BY capability_domain, seniority, city) AS of_market
    FROM ({{silver_build}})
    WHERE city <> ''
    GROUP BY company_clean, capability_domain, seniority, city
),
walk (step, company_clean, score) AS (
    SELECT DISTINCT 0, company_clean, 1::DOUBLE FROM hiring WHERE company_clean = 'quorvexa systems'
    UNION ALL
    SELECT step + 1, company_clean, 0.85 * sum(received * of_market) + if(company_clean = 'quorvexa systems', 0.15, 0)
    FROM (
        SELECT step, market, sum(score * of_company) AS received
        FROM walk JOIN hiring USING (company_clean)
        WHERE step < 10
        GROUP BY step, market
    ) JOIN hiring USING (market)
    GROUP BY step, company_clean
)
SELECT company_clean, score FROM walk WHERE step = 10
