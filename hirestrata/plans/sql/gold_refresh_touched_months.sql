WITH silver AS ({{silver_build}}),
touched AS (SELECT DISTINCT year_month FROM silver WHERE extracted_at > TIMESTAMP '2026-03-17' AND {{is_tech}})
SELECT g.* FROM ({{tech_mix}}) g JOIN touched t ON g.year_month IS NOT DISTINCT FROM t.year_month
