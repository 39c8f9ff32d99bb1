-- Silver with the middle of each sound salary range.
SELECT *,
    CASE WHEN isfinite(salary_min) AND isfinite(salary_max) AND salary_min > 0 AND salary_min <= salary_max
        THEN (salary_min + salary_max) / 2
    END AS pay
FROM ({{silver_build}})
