-- Each posting on a used page of a tracked search, cleaned, with what the ingestion does with it.
WITH uncleaned AS (
    SELECT f.*,
        row_number() OVER (PARTITION BY run_id, job_id ORDER BY company_seq, page_no, result_no) > 1 AS is_repeat,
        company_name_searched AS searched
    FROM ({{flatten_postings}}) f
    JOIN ({{paging_cutoff}}) USING (run_id, company_name_searched)
    JOIN (SELECT company_name, min(company_seq) AS company_seq FROM tracked_companies GROUP BY ALL)
        ON company_name = company_name_searched
    WHERE page_no <= pages_used
)
SELECT * EXCLUDE (page_no, result_no, is_repeat),
    CASE
        WHEN is_repeat THEN 'repeat'
        WHEN job_id IS NULL THEN 'loaded'
        WHEN job_id IN (SELECT job_id FROM raw_job_postings) THEN 'skipped'
        WHEN run_id > min(run_id) OVER (PARTITION BY job_id) THEN 'skipped'
        ELSE 'loaded'
    END AS outcome
FROM ({{without_nan}})
