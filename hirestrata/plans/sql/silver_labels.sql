job_id, extracted_at, title_clean, company_clean, city, year_month, seniority, is_remote, capability_domain
