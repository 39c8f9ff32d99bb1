SELECT period_start, period_start + INTERVAL 28 DAYS AS period_end, capability_domain, count(DISTINCT job_id) AS postings
FROM (
    SELECT job_id, {{capability_label}} AS capability_domain,
        date_trunc('week', created)::TIMESTAMP - to_days(unnest([0, 7, 14, 21])) AS period_start
    FROM (SELECT *, lower(job_title) AS title_clean FROM raw_job_postings)
    WHERE job_id IS NOT NULL AND created IS NOT NULL AND length(job_title) > 3
)
GROUP BY period_start, capability_domain
