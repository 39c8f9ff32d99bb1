-- Gold without the null month, with each month's first day.
SELECT *, (year_month || '-01')::DATE AS first_day FROM ({{gold_company_tech_mix}}) WHERE year_month IS NOT NULL
