WITH api_pages AS (SELECT * FROM api_page_archive),
searches AS (
    SELECT DISTINCT run_id, company_name_searched, pages_used, fetched_at::DATE AS fetch_date
    FROM ({{paging_cutoff}}) JOIN api_pages USING (run_id, company_name_searched)
    WHERE stop_reason = 'empty' AND page_no = 1
),
listed AS (
    SELECT company_name_searched AS raw_name, job_id, min(fetch_date) AS opened, max(fetch_date) AS last_seen,
        lower(first(job_title ORDER BY fetch_date, run_id, page_no, result_no)) AS title_clean
    FROM searches JOIN ({{flatten_postings}}) USING (run_id, company_name_searched)
    WHERE page_no <= pages_used AND lower(job_id) <> 'nan'
    GROUP BY ALL
),
spans AS (
    SELECT {{standard_name}} AS company_clean, {{capability_label}} AS capability_domain,
        coalesce(closing, last_seen) - opened AS days, count(*) AS postings, count(closing) AS closed
    FROM (
        SELECT *,
            (SELECT min(fetch_date) FROM searches WHERE company_name_searched = raw_name AND fetch_date > last_seen)
                AS closing
        FROM listed
        WHERE opened > (SELECT min(fetch_date) FROM searches WHERE company_name_searched = raw_name)
    )
    GROUP BY ALL
),
steps AS (
    SELECT *, 1 - closed / sum(postings) OVER (PARTITION BY company_clean, capability_domain ORDER BY days DESC) AS step
    FROM spans
)
SELECT company_clean, capability_domain, sum(postings)::BIGINT AS postings, sum(closed)::BIGINT AS closed_postings,
    (min(days) FILTER (survival < 0.500000001))::INT AS median_days,
    coalesce(product(step) FILTER (days <= 30), 1) AS listed_after_30_days
FROM (SELECT *, product(step) OVER (PARTITION BY company_clean, capability_domain ORDER BY days) AS survival FROM steps)
GROUP BY ALL
