WITH postings AS ({{silver_build}}),
silver AS (
    SELECT * FROM postings WHERE job_id IS NULL OR created IS NULL
    UNION ALL
    SELECT * FROM postings WHERE job_id IS NOT NULL AND created IS NOT NULL
    WINDOW vacancy AS (PARTITION BY company_clean, title_clean, city ORDER BY created, job_id)
    QUALIFY coalesce(created > lag(created) OVER vacancy + INTERVAL 720 HOURS, true)
)
{{tech_mix}}
