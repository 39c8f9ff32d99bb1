WITH ranks AS (
    SELECT DISTINCT company_clean, year_month, tech_intensity_rank AS place, total_tech_jobs AS jobs
    FROM ({{gold_company_tech_mix}})
)
SELECT company_clean, p.place AS previous_rank, c.place AS current_rank,
    coalesce(p.jobs, 0) AS previous_jobs, coalesce(c.jobs, 0) AS current_jobs, p.place - c.place AS places_gained,
    CASE
        WHEN p.place IS NULL THEN 'entered'
        WHEN c.place IS NULL THEN 'left'
        WHEN p.place > c.place THEN 'up'
        WHEN p.place < c.place THEN 'down'
        ELSE 'same'
    END AS movement
FROM (SELECT * FROM ranks WHERE year_month = '2026-02') p
FULL JOIN (SELECT * FROM ranks WHERE year_month = '2026-03') c USING (company_clean)
