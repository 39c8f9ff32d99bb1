-- The rows of uncleaned, with NaN and 'nan' as null.
SELECT * REPLACE (
    if(lower(company_name_searched) = 'nan', NULL, company_name_searched) AS company_name_searched,
    if(lower(job_id) = 'nan', NULL, job_id) AS job_id,
    if(lower(job_title) = 'nan', NULL, job_title) AS job_title,
    if(lower(company) = 'nan', NULL, company) AS company,
    if(lower(location) = 'nan', NULL, location) AS location,
    if(lower(description) = 'nan', NULL, description) AS description,
    if(isnan(salary_min), NULL, salary_min) AS salary_min,
    if(isnan(salary_max), NULL, salary_max) AS salary_max,
    if(lower(contract_type) = 'nan', NULL, contract_type) AS contract_type,
    if(lower(contract_time) = 'nan', NULL, contract_time) AS contract_time,
    if(lower(category) = 'nan', NULL, category) AS category,
    if(lower(redirect_url) = 'nan', NULL, redirect_url) AS redirect_url
)
FROM uncleaned
