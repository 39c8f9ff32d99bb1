WITH RECURSIVE months AS (
    SELECT run_month, row_number() OVER (ORDER BY run_month) AS run_no
    FROM (
        SELECT DISTINCT strftime(extracted_at, '%Y-%m') AS run_month
        FROM raw_job_postings WHERE extracted_at > TIMESTAMP '2000-01-01'
    )
),
runs (run_no, run_month, mark_before, rows_read, rows_appended, mark_after) AS (
    SELECT 0::BIGINT, '', NULL::TIMESTAMP, 0::BIGINT, 0::BIGINT, TIMESTAMP '2000-01-01'
    UNION ALL
    SELECT run_no, run_month, mark, count(*), count(*) FILTER (appended),
        coalesce(max(extracted_at) FILTER (appended), mark)
    FROM (
        SELECT m.run_no, m.run_month, p.mark_after AS mark, extracted_at,
            row_number() OVER (PARTITION BY job_id ORDER BY extracted_at) = 1 AND length(job_title) > 3 AS appended
        FROM runs p
        JOIN months m ON m.run_no = p.run_no + 1
        JOIN raw_job_postings ON extracted_at > p.mark_after AND strftime(extracted_at, '%Y-%m') <= m.run_month
    )
    GROUP BY run_no, run_month, mark
)
SELECT * EXCLUDE (run_no) FROM runs WHERE run_no > 0
