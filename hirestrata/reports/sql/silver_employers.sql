-- Each Silver posting's company with the standard name of its employer, null if it names none.
SELECT company_clean, nullif({{standard_name}}, '') AS employer
FROM (SELECT company_clean, company AS raw_name FROM ({{silver_build}}))
