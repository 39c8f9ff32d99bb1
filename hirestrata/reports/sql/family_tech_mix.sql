WITH silver AS (
    SELECT group_name AS company_clean, company_name, capability_domain, year_month
    FROM ({{silver_build}}) s JOIN ({{employer_name_groups}}) ON company_name = s.company_clean
),
members AS (
    SELECT company_clean, capability_domain, year_month, count(DISTINCT company_name) AS companies
    FROM silver GROUP BY ALL
)
SELECT mix.company_clean AS group_name, mix.* EXCLUDE (company_clean), companies
FROM ({{tech_mix}}) mix
JOIN members ON (mix.company_clean, mix.capability_domain, mix.year_month)
    IS NOT DISTINCT FROM (members.company_clean, members.capability_domain, members.year_month)
