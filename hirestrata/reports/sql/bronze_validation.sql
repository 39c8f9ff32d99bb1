SELECT check_name, failing_rows, total_rows, failing_rows = 0 AS passed
FROM (
    SELECT count(*) AS total_rows,
        count(*) FILTER (job_id IS NULL) AS null_id,
        count(*) FILTER (copies > 1) AS repeated_id,
        count(*) FILTER (job_title IS NULL OR length(job_title) <= 3) AS bad_title,
        count(*) FILTER (created IS NULL) AS null_created,
        count(*) FILTER (created > extracted_at) AS created_after_extraction,
        count(*) FILTER (NOT isfinite(salary_min) OR salary_min <= 0 OR NOT isfinite(salary_max) OR salary_max <= 0)
            AS bad_salary,
        count(*) FILTER (isfinite(salary_min) AND isfinite(salary_max) AND salary_min > salary_max) AS swapped_salary,
        count(*) FILTER (length(description) >= 500) AS cut_description
    FROM (SELECT *, count(job_id) OVER (PARTITION BY job_id) AS copies FROM raw_job_postings)
) UNPIVOT (failing_rows FOR check_name IN (COLUMNS(* EXCLUDE (total_rows))))
