WITH pages AS ({{page_states}}),
wanted AS (
    SELECT *, unnest(range(1, 11)) AS page_no FROM (SELECT DISTINCT run_id, company_name_searched FROM pages)
),
followed AS (
    SELECT *, coalesce(min(page_no) FILTER (page_state IS DISTINCT FROM 'good') OVER search, 11) AS stop_no
    FROM wanted LEFT JOIN pages USING (run_id, company_name_searched, page_no)
    WINDOW search AS (PARTITION BY run_id, company_name_searched)
)
SELECT run_id, company_name_searched, (stop_no - 1)::INT AS pages_used,
    coalesce(sum(entries) FILTER (page_no < stop_no), 0)::BIGINT AS postings,
    if(stop_no = 11, 'limit', coalesce(max(page_state) FILTER (page_no = stop_no), 'missing')) AS stop_reason
FROM followed
GROUP BY run_id, company_name_searched, stop_no
