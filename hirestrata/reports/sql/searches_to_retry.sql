WITH searches AS ({{paging_cutoff}}),
latest AS (
    SELECT company_name_searched AS company_name, stop_reason, run_id AS last_run_id,
        max(run_id) FILTER (stop_reason IN ('empty', 'limit')) OVER name AS last_whole_run_id
    FROM searches
    WINDOW name AS (PARTITION BY company_name_searched)
    QUALIFY run_id = max(run_id) OVER name
)
SELECT company_name, min(company_seq) AS company_seq, coalesce(stop_reason, 'unsearched') AS stop_reason,
    last_run_id, last_whole_run_id
FROM tracked_companies LEFT JOIN latest USING (company_name)
WHERE last_whole_run_id IS NULL OR last_whole_run_id < last_run_id
GROUP BY ALL
