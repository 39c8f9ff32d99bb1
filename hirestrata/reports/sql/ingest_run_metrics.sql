SELECT run_id, count(outcome) AS fetched,
    count(*) FILTER (outcome = 'repeat') AS repeats,
    count(*) FILTER (outcome = 'skipped') AS skipped,
    count(*) FILTER (outcome = 'loaded') AS loaded,
    count(DISTINCT searched) FILTER (outcome <> 'repeat') AS companies_covered
FROM (SELECT DISTINCT run_id FROM api_pages) LEFT JOIN ({{ingest_outcomes}}) USING (run_id)
GROUP BY run_id
