WITH searches AS (
    SELECT DISTINCT run_id, company_name_searched, pages_used, fetched_at::DATE AS fetch_date
    FROM ({{paging_cutoff}}) JOIN api_pages USING (run_id, company_name_searched)
    WHERE stop_reason = 'empty' AND page_no = 1
),
listings AS (
    SELECT company_name_searched, fetch_date,
        coalesce(list(DISTINCT job_id) FILTER (job_id IS NOT NULL AND page_no <= pages_used), []) AS ids
    FROM searches LEFT JOIN ({{flatten_postings}}) USING (run_id, company_name_searched)
    GROUP BY ALL
)
SELECT company_name_searched, fetch_date, previous_date, len(ids) AS listed,
    if(previous_date IS NULL, NULL, len(ids) - len(list_intersect(ids, previous_ids))) AS opened,
    len(previous_ids) - len(list_intersect(ids, previous_ids)) AS closed
FROM (
    SELECT *, lag(fetch_date) OVER history AS previous_date, lag(ids) OVER history AS previous_ids
    FROM listings
    WINDOW history AS (PARTITION BY company_name_searched ORDER BY fetch_date)
)
