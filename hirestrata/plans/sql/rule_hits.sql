-- Each distinct title_clean in titled with each rule whose keyword it contains.
SELECT *, as_word OR NOT whole_word AS matches
FROM (
    SELECT title_clean, rule_id, rule_set, label, whole_word,
        regexp_matches(title_clean, '(^|[^\pL\p{Nd}])' || regexp_escape(lower(keyword)) || '($|[^\pL\p{Nd}])') AS as_word
    FROM (SELECT DISTINCT title_clean FROM titled)
    JOIN title_rules ON keyword <> '' AND contains(title_clean, lower(keyword))
)
