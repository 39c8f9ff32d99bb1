SELECT job_id, company_name_searched, job_title, extracted_at, reason
FROM ({{bronze_verdicts}})
WHERE reason IS NOT NULL
