SELECT *, count(*) OVER (PARTITION BY company_clean) AS spellings
FROM (
    SELECT raw_name AS company_name_searched, {{standard_name}} AS company_clean, count(*) AS row_count
    FROM (SELECT company_name_searched AS raw_name FROM raw_job_postings)
    GROUP BY ALL
)
