-- Each posting in silver with each skill that its description mentions.
SELECT DISTINCT job_id, company_clean, year_month, skill
FROM (SELECT job_id, company_clean, year_month, lower(description) AS text FROM silver)
JOIN (SELECT DISTINCT lower(term) AS term, skill FROM skill_terms WHERE term <> '')
    ON CASE WHEN contains(text, term)
        THEN regexp_matches(
            regexp_replace(text, '[\pL\p{Nd}]', chr(1) || '\0' || chr(1), 'g'),
            '(^|[^\x01])' || regexp_escape(regexp_replace(term, '[\pL\p{Nd}]', chr(1) || '\0' || chr(1), 'g')) || '($|[^\x01])'
        )
    END
