SELECT count(*) AS gold_rows, count(DISTINCT company_clean) AS companies, count(DISTINCT year_month) AS month_count,
    coalesce(string_agg(DISTINCT year_month, ',' ORDER BY year_month), '') AS months_covered,
    count(*) - count(year_month) AS undated_rows
FROM ({{gold_company_tech_mix}})
