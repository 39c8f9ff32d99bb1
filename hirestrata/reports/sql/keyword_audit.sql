WITH titled AS ({{silver_build}}),
hits AS (
    SELECT *, rule_id = min(rule_id) FILTER (matches) OVER (PARTITION BY title_clean, rule_set) AS wins
    FROM ({{rule_hits}})
)
SELECT rule_id, keyword, count(*) FILTER (matches) AS matched, count(*) FILTER (wins) AS won,
    count(*) FILTER (NOT as_word) AS inside_word_only,
    CASE WHEN matched = 0 THEN 'unused' WHEN won = 0 THEN 'shadowed' ELSE 'live' END AS verdict
FROM title_rules r LEFT JOIN (hits JOIN titled USING (title_clean)) USING (rule_id)
WHERE r.rule_set IN ('capability', 'seniority')
GROUP BY rule_id, keyword
