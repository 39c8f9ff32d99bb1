-- The rows of titled with their labels under title_rules.
SELECT titled.*, capability_rule_id, seniority_rule_id,
    coalesce(ruled_capability, 'other') AS new_capability, coalesce(ruled_seniority, 'Mid') AS new_seniority
FROM titled
LEFT JOIN (
    SELECT title_clean,
        min(rule_id) FILTER (rule_set = 'capability') AS capability_rule_id,
        arg_min(label, rule_id) FILTER (rule_set = 'capability') AS ruled_capability,
        min(rule_id) FILTER (rule_set = 'seniority') AS seniority_rule_id,
        arg_min(label, rule_id) FILTER (rule_set = 'seniority') AS ruled_seniority
    FROM ({{rule_hits}})
    WHERE matches
    GROUP BY title_clean
) USING (title_clean)
