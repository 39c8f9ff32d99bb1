SELECT company_name, min(company_seq) AS company_seq, count(DISTINCT job_id) AS postings,
    max(extracted_at) AS last_extracted_at,
    CASE WHEN count(company_seq) = 0 THEN 'untracked' WHEN count(extracted_at) = 0 THEN 'silent' ELSE 'covered' END
        AS coverage
FROM (
    SELECT company_name, company_seq FROM tracked_companies
    UNION ALL BY NAME
    SELECT company_name_searched AS company_name, job_id, extracted_at FROM raw_job_postings
)
GROUP BY company_name
