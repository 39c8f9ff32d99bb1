WITH RECURSIVE named AS ({{silver_employers}}),
links AS (
    SELECT company_clean, employer
    FROM named
    GROUP BY company_clean, employer
    QUALIFY employer <> company_clean AND count(*) >= 2
        AND 10 * count(*) >= sum(count(*)) OVER (PARTITION BY company_clean)
),
steps AS (SELECT company_clean AS here, employer AS there FROM links UNION SELECT employer, company_clean FROM links),
reach (company_name, origin) AS (
    SELECT name, name FROM (SELECT company_clean AS name FROM named UNION SELECT employer FROM links)
    UNION
    SELECT there, origin FROM reach JOIN steps ON here = company_name WHERE origin < there
)
SELECT company_name, group_name, count(*) OVER family AS group_size, (sum(postings) OVER family)::BIGINT AS group_postings
FROM (SELECT company_name, min(origin) AS group_name FROM reach GROUP BY ALL)
LEFT JOIN (SELECT company_clean AS company_name, count(*) AS postings FROM named GROUP BY ALL) USING (company_name)
WINDOW family AS (PARTITION BY group_name)
