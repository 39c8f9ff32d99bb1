SELECT capability_domain, seniority, count(*) AS postings, count(pay) AS paid_postings,
    quantile_cont(pay, 0.25) AS pay_p25, quantile_cont(pay, 0.5) AS pay_median, quantile_cont(pay, 0.75) AS pay_p75,
    avg(pay) AS pay_mean
FROM ({{silver_with_pay}})
GROUP BY ALL
