WITH silver AS ({{silver_build}})
SELECT skill, m.year_month, count(*) AS postings, count(DISTINCT company_clean) AS companies,
    count(*) / any_value(total) AS posting_share
FROM ({{skill_mentions}}) m
JOIN (SELECT year_month, count(*) AS total FROM silver GROUP BY ALL) t ON m.year_month IS NOT DISTINCT FROM t.year_month
GROUP BY skill, m.year_month
