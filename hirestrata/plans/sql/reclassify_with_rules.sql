WITH titled AS ({{silver_build}})
SELECT job_id, new_capability AS capability_domain, capability_rule_id, new_seniority AS seniority, seniority_rule_id
FROM ({{relabelled}})
