WITH named AS (
    SELECT *, {{standard_name}} AS employer, count(*) OVER (PARTITION BY company) AS uses
    FROM (SELECT *, company AS raw_name FROM ({{silver_build}}))
)
SELECT *, (rank() OVER (ORDER BY tech_postings DESC))::INT AS candidate_rank
FROM (
    SELECT employer, first(company ORDER BY uses DESC, company) AS search_name, count(*) AS postings,
        count(*) FILTER {{is_tech}} AS tech_postings, count(DISTINCT company_clean) AS found_by,
        max(created) AS last_created
    FROM named
    WHERE employer <> ''
        AND employer NOT IN (SELECT {{standard_name}} FROM (SELECT company_name AS raw_name FROM tracked_companies))
        AND employer NOT IN (SELECT employer FROM ({{employer_near_matches}}))
    GROUP BY employer
)
WHERE tech_postings > 0
