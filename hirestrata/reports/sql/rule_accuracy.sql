WITH titled AS (
    SELECT lower(job_title) AS title_clean, capability_label
    FROM title_labels
    WHERE job_title IS NOT NULL AND capability_label IS NOT NULL
),
guesses AS (
    SELECT capability_label, unnest(['built_in', 'proposed']) AS rule_source,
        unnest([{{capability_label}}, new_capability]) AS guess
    FROM ({{relabelled}})
)
SELECT rule_source, label, count(*) FILTER (given) AS labelled, count(*) FILTER (NOT given) AS predicted,
    count(*) FILTER (given AND guess = capability_label) AS correct,
    correct / nullif(predicted, 0) AS precision_rate, correct / nullif(labelled, 0) AS recall_rate
FROM (SELECT *, unnest([capability_label, guess]) AS label, unnest([true, false]) AS given FROM guesses)
GROUP BY rule_source, label
