WITH postings AS (
    SELECT year_month, extracted_at::DATE - date_trunc('month', created)::DATE AS came_on,
        (max(extracted_at) OVER ())::DATE - date_trunc('month', created)::DATE AS reached
    FROM ({{silver_build}})
    WHERE created IS NOT NULL
),
days AS (
    SELECT day, count(*) FILTER (came_on < day) / count(*) AS came_earlier
    FROM (SELECT DISTINCT came_on AS day FROM postings) JOIN postings ON day BETWEEN came_on AND reached
    GROUP BY day
)
SELECT year_month, postings, coalesce(product(came_earlier), 1) AS completeness,
    postings / nullif(completeness, 0) AS expected_postings
FROM (SELECT year_month, reached, count(*) AS postings FROM postings GROUP BY ALL) LEFT JOIN days ON day > reached
GROUP BY year_month, postings
