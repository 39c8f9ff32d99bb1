WITH kept AS (SELECT * FROM posting_batch QUALIFY fetch_seq = min(fetch_seq) OVER (PARTITION BY job_id))
SELECT (row_number() OVER (ORDER BY count(*) DESC, category))::INT AS category_rank, category, count(*) AS postings,
    (SELECT count(DISTINCT company_name_searched) FROM kept) AS companies_covered
FROM kept
WHERE category IS NOT NULL
GROUP BY category
QUALIFY category_rank <= 10
