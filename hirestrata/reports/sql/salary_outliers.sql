SELECT job_id, company_clean, capability_domain, seniority, pay, pay_median, if(pay < pay_p25, 'low', 'high') AS direction
FROM ({{silver_with_pay}}) JOIN ({{salary_bands}}) USING (capability_domain, seniority)
WHERE pay NOT BETWEEN pay_p25 - 1.5 * (pay_p75 - pay_p25) AND pay_p75 + 1.5 * (pay_p75 - pay_p25)
