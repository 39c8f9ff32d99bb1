SELECT company_clean, count(*) AS postings, count(*) - count(employer) AS unnamed,
    count(*) FILTER (employer <> company_clean) AS mismatched,
    mismatched / nullif(count(employer), 0) AS mismatch_rate,
    first(employer ORDER BY frequency DESC, employer) FILTER (employer <> company_clean) AS top_other_employer
FROM (SELECT *, count(*) OVER (PARTITION BY company_clean, employer) AS frequency FROM ({{silver_employers}}))
GROUP BY company_clean
