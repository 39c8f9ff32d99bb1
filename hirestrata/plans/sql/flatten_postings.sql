SELECT * REPLACE ({{created_in_utc}} AS created)
FROM (
    SELECT run_id, page_no, result_no::INT AS result_no, company_name_searched,
        entry ->> '$.id' AS job_id,
        entry ->> '$.title' AS job_title,
        entry ->> '$.company.display_name' AS company,
        entry ->> '$.location.display_name' AS location,
        entry ->> '$.description' AS description,
        TRY_CAST(regexp_extract(entry ->> '$.salary_min', '^[-+\d.eE ]+$') AS DOUBLE) AS salary_min,
        TRY_CAST(regexp_extract(entry ->> '$.salary_max', '^[-+\d.eE ]+$') AS DOUBLE) AS salary_max,
        entry ->> '$.contract_type' AS contract_type,
        entry ->> '$.contract_time' AS contract_time,
        entry ->> '$.category.label' AS category,
        entry ->> '$.created' AS created,
        entry ->> '$.redirect_url' AS redirect_url,
        fetched_at AS extracted_at
    FROM (
        SELECT run_id, page_no, company_name_searched, fetched_at,
            unnest(json_extract(document, '$.results[*]')) AS entry, unnest(range(1, entries + 1)) AS result_no
        FROM ({{page_states}})
        WHERE page_state = 'good'
    )
)
