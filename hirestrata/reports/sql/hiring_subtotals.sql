SELECT grouping(capability_domain, seniority, is_remote, contract_type)::INT AS totalled,
    capability_domain, seniority, is_remote, contract_type,
    count(*) AS postings, count(DISTINCT company_clean) AS companies
FROM ({{silver_build}})
GROUP BY CUBE (capability_domain, seniority, is_remote, contract_type)
HAVING postings > 0
