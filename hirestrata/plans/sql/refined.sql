-- The Silver rows that one run makes of the Bronze rows in incoming.
SELECT * EXCLUDE (raw_name),
    {{standard_name}} AS company_clean,
    trim(regexp_extract(location, '^[^,]*'), ' ') AS city,
    year(created)::INT AS year,
    month(created)::INT AS month,
    strftime(created, '%Y-%m') AS year_month,
    {{seniority_label}} AS seniority,
    coalesce(title_clean LIKE '%remote%' OR lower(location) LIKE '%remote%', false) AS is_remote,
    {{capability_label}} AS capability_domain
FROM (
    SELECT *, lower(job_title) AS title_clean, company_name_searched AS raw_name
    FROM incoming
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY extracted_at) = 1
)
WHERE length(job_title) > 3
