WITH silver AS ({{silver_build}}),
mentions AS (SELECT job_id, skill, count(*) OVER (PARTITION BY skill) AS postings FROM ({{skill_mentions}}))
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS both_postings,
    a.postings AS postings_a, b.postings AS postings_b,
    count(*) * (SELECT count(*) FROM silver) / (a.postings * b.postings) AS lift
FROM mentions a JOIN mentions b ON a.job_id IS NOT DISTINCT FROM b.job_id AND a.skill < b.skill
GROUP BY a.skill, b.skill, a.postings, b.postings
