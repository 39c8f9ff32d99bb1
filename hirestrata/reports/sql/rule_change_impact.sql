WITH titled AS ({{silver_build}})
SELECT rule_set, old_label, new_label, count(*) AS postings, count(DISTINCT company_clean) AS companies,
    count(*) / sum(count(*)) OVER (PARTITION BY rule_set, old_label) AS share_of_old
FROM (
    SELECT company_clean, unnest(['capability', 'seniority']) AS rule_set,
        unnest([capability_domain, seniority]) AS old_label, unnest([new_capability, new_seniority]) AS new_label
    FROM ({{relabelled}})
)
GROUP BY rule_set, old_label, new_label
