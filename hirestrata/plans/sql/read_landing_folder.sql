SELECT run_id, company_name_searched, page_no, page_state,
    count(result_no) AS postings, count(result_no) - count(job_id) AS missing_ids
FROM ({{page_states}}) LEFT JOIN ({{flatten_postings}}) USING (run_id, company_name_searched, page_no)
GROUP BY ALL
