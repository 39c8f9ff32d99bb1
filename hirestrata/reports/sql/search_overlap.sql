WITH holdings AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS size
    FROM (SELECT DISTINCT company_name_searched AS name, job_id FROM ({{flatten_postings}}) WHERE lower(job_id) <> 'nan')
)
SELECT a.name AS name_a, b.name AS name_b, count(*) AS shared_postings, a.size AS postings_a, b.size AS postings_b,
    count(*) / (a.size + b.size - count(*)) AS overlap
FROM holdings a JOIN holdings b ON a.job_id = b.job_id AND a.name < b.name
GROUP BY a.name, b.name, a.size, b.size
