SELECT job_title, location, trim(regexp_extract(location, '^[^,]*'), ' ') AS city,
    coalesce(lower(job_title) LIKE '%remote%' OR lower(location) LIKE '%remote%', false) AS is_remote,
    count(*) AS row_count
FROM raw_job_postings
GROUP BY ALL
