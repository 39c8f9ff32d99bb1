-- The Gold rows in published, after those in republished have replaced their months.
SELECT * FROM republished
UNION ALL
SELECT * FROM published p
WHERE NOT EXISTS (SELECT 1 FROM republished r WHERE r.year_month IS NOT DISTINCT FROM p.year_month)
