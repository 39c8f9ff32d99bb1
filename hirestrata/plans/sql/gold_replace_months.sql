WITH postings AS ({{silver_build}}),
published AS (
    WITH silver AS (SELECT * FROM postings WHERE extracted_at <= TIMESTAMP '2026-01-15')
    {{tech_mix}}
),
republished AS (
    WITH silver AS (SELECT * FROM postings WHERE year_month IS NULL OR year_month >= '2026-01')
    {{tech_mix}}
)
{{months_replaced}}
