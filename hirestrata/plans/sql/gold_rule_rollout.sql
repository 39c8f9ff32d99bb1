WITH published AS ({{gold_company_tech_mix}}),
titled AS (SELECT * FROM ({{silver_build}}) WHERE year_month >= '2026-01'),
republished AS (
    WITH silver AS (SELECT company_clean, new_capability AS capability_domain, year_month FROM ({{relabelled}}))
    {{tech_mix}}
)
{{months_replaced}}
