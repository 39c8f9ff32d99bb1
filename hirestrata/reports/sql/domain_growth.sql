WITH gold AS ({{dated_gold}}),
calendar AS (SELECT unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH))::DATE AS first_day FROM gold),
monthly AS (
    SELECT capability_domain, strftime(first_day, '%Y-%m') AS year_month, coalesce(sum(job_count), 0)::BIGINT AS total_jobs
    FROM (SELECT DISTINCT capability_domain, calendar.first_day FROM gold, calendar)
    LEFT JOIN gold USING (capability_domain, first_day)
    GROUP BY capability_domain, first_day
)
SELECT *, (sum(total_jobs) OVER history)::BIGINT AS running_jobs,
    (total_jobs - lag(total_jobs) OVER history) / nullif(lag(total_jobs) OVER history, 0) AS month_growth,
    (total_jobs - lag(total_jobs, 12) OVER history) / nullif(lag(total_jobs, 12) OVER history, 0) AS year_growth
FROM monthly
WINDOW history AS (PARTITION BY capability_domain ORDER BY year_month)
